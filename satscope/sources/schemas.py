"""Declared schemas and column roles of the customer-satisfaction study.

Measures and dates are declared as text: the exports use a decimal comma and
yearless dates, and type inference would turn ``01.10`` into 1.1.  The lists
below name the columns each step works on; they are the single place where
the study's column names live.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "SK_ID"
CELL = "CELL_LAC_ID"
LABEL = "CSI"
MONTH = "SNAP_DATE_month"

# Category codes of a subscriber snapshot (numeric codes, stored as double).
CATEGORY_COLUMNS = [
    "COM_CAT_1", "COM_CAT_2", "COM_CAT_3", "BASE_TYPE", "ACT", "ARPU_GROUP",
    "COM_CAT_7", "DEVICE_TYPE_ID", "INTERNET_TYPE_ID", "COM_CAT_25", "COM_CAT_26",
    "COM_CAT_34",
]

# Money and usage measures of a subscriber snapshot (locale text).
SNAPSHOT_MEASURES = [
    "REVENUE", "ITC", "VAS", "RENT_CHANNEL", "ROAM", "COST", "COM_CAT_8",
    "COM_CAT_17", "COM_CAT_18", "COM_CAT_19", "COM_CAT_20", "COM_CAT_21",
    "COM_CAT_22", "COM_CAT_23", "COM_CAT_24", "COM_CAT_27", "COM_CAT_28",
    "COM_CAT_29", "COM_CAT_30", "COM_CAT_31", "COM_CAT_32", "COM_CAT_33",
]

# Monthly usage per subscriber and cell.
USAGE_MEASURES = ["SUM_MINUTES", "SUM_DATA_MB", "SUM_DATA_MIN"]

# Availability and success rates per radio generation.
AVAILABILITY_MEASURES = [
    "CELL_AVAILABILITY_2G", "CELL_AVAILABILITY_3G", "CELL_AVAILABILITY_4G",
    "CSSR_2G", "CSSR_3G", "PSSR_2G", "PSSR_3G", "PSSR_LTE",
]

# Blocking and drop rates.
FAILURE_MEASURES = [
    "ERAB_PS_BLOCKING_RATE_LTE", "ERAB_PS_BLOCKING_RATE_PLMN_LTE", "ERAB_PS_DROP_RATE_LTE",
    "RAB_CS_BLOCKING_RATE_3G", "RAB_CS_DROP_RATE_3G", "RAB_PS_BLOCKING_RATE_3G",
    "RAB_PS_DROP_RATE_3G", "RRC_BLOCKING_RATE_3G", "RRC_BLOCKING_RATE_LTE",
    "TBF_DROP_RATE_2G", "TCH_DROP_RATE_2G",
]

# Load, resource-block and volume measures.
LOAD_MEASURES = [
    "PART_CQI_QPSK_LTE", "PART_MCS_QPSK_LTE", "RBU_AVAIL_DL", "RBU_AVAIL_UL",
    "RBU_OTHER_DL", "RBU_OTHER_UL", "RBU_OWN_DL", "RBU_OWN_UL", "SHO_FACTOR",
    "UTIL_CE_DL_3G", "UL_VOLUME_LTE", "DL_VOLUME_LTE", "TOTAL_DL_VOLUME_3G",
    "TOTAL_UL_VOLUME_3G",
]

# Daily KPI measures that no step uses; they are dropped on read.
UNUSED_KPI_MEASURES = [
    "HSPDSCH_CODE_UTIL_3G", "NODEB_CNBAP_LOAD_HARDWARE", "PROC_LOAD_3G",
    "RBU_AVAIL_DL_LTE", "RTWP_3G", "UTIL_BRD_CPU_3G", "UTIL_CE_HW_DL_3G",
    "UTIL_CE_UL_3G", "UTIL_SUBUNITS_3G",
]

# The 33 used daily measures, in the export's column order.
KPI_MEASURES = AVAILABILITY_MEASURES + FAILURE_MEASURES + LOAD_MEASURES

# Monthly KPI scores produced by the cell KPI job, in output order.
KPI_SCORE_COLUMNS = [
    "CELL_AVAILABILITY_2G_sum", "CELL_AVAILABILITY_3G_sum", "CELL_AVAILABILITY_4G_sum",
    "DROP_RATE_2G_sum", "BLOCKING_RATE_3G_sum", "BLOCKING_RATE_LTE_sum",
    "PART_CQI_LTE", "RBU_AVAIL", "RBU_OTHER_LTE", "RBU_OWN_LTE", "VOLUME_LTE",
    "VOLUME_3G", "SHO_FACTOR", "UTIL_CE_DL_3G",
]

# KPI scores that get a per-subscriber profile (the two pass-through
# measures do not).
PROFILED_KPI_SCORES = KPI_SCORE_COLUMNS[:12]

# Measures profiled per subscriber by the feature build.
PROFILED_MEASURES = SNAPSHOT_MEASURES + USAGE_MEASURES + PROFILED_KPI_SCORES


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "subs_csi_train": _fields([(KEY, _L), (LABEL, _I), ("CONTACT_DATE", _S)]),
    "subs_csi_test": _fields([(KEY, _L), ("CONTACT_DATE", _S)]),
    "subs_features": _fields(
        [(KEY, _L), ("SNAP_DATE", _S)]
        + [(c, _D) for c in CATEGORY_COLUMNS]
        + [(c, _S) for c in SNAPSHOT_MEASURES]
    ),
    "subs_bs_consumption": _fields(
        [(KEY, _L), (CELL, _L), ("MON", _S)] + [(c, _S) for c in USAGE_MEASURES]
    ),
    "subs_bs_voice_session": _fields(
        [(KEY, _L), (CELL, _L), ("START_TIME", _S), ("VOICE_DUR_MIN", _S)]
    ),
    "subs_bs_data_session": _fields(
        [(KEY, _L), (CELL, _L), ("START_TIME", _S), ("DATA_VOL_MB", _S)]
    ),
    "bs_avg_kpi": _fields(
        [(CELL, _L), ("T_DATE", _S)]
        + [(c, _S) for c in KPI_MEASURES + UNUSED_KPI_MEASURES]
    ),
    "fold_scores": _fields(
        [(KEY, _L), (MONTH, _I), ("fold", _I), ("split", _S), ("score", _D)]
    ),
    "fold_importances": _fields(
        [("run_id", _L), ("fold", _I), ("feature", _S), ("importance", _D)]
    ),
}

# Export names use '#' where the stored tables use '_' (COM_CAT#1).
EXPORT_NAME_CHAR = "#"
