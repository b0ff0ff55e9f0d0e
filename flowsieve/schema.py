"""Flow record schema: the 78 wire names, their clean column names, and fixed field lists.

A flow record carries 78 statistics of one network flow. Producers key them by
their *raw* wire names (leading spaces, ``/`` and ``.`` included); the scorer and
the prediction store use *clean* names (trimmed, with ``/``, space and ``.``
turned into ``_``). The order below is the model's feature-vector order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 78 raw feature names of a flow record, exactly as producers send them,
# in feature-vector order (Destination Port first, Idle Min last).
RAW_FEATURE_NAMES = [
    " Destination Port", " Flow Duration", " Total Fwd Packets", " Total Backward Packets",
    "Total Length of Fwd Packets", " Total Length of Bwd Packets", " Fwd Packet Length Max",
    " Fwd Packet Length Min", " Fwd Packet Length Mean", " Fwd Packet Length Std",
    "Bwd Packet Length Max", " Bwd Packet Length Min", " Bwd Packet Length Mean",
    " Bwd Packet Length Std", "Flow Bytes/s", " Flow Packets/s", " Flow IAT Mean",
    " Flow IAT Std", " Flow IAT Max", " Flow IAT Min", "Fwd IAT Total", " Fwd IAT Mean",
    " Fwd IAT Std", " Fwd IAT Max", " Fwd IAT Min", "Bwd IAT Total", " Bwd IAT Mean",
    " Bwd IAT Std", " Bwd IAT Max", " Bwd IAT Min", "Fwd PSH Flags", " Bwd PSH Flags",
    " Fwd URG Flags", " Bwd URG Flags", " Fwd Header Length", " Bwd Header Length",
    "Fwd Packets/s", " Bwd Packets/s", " Min Packet Length", " Max Packet Length",
    " Packet Length Mean", " Packet Length Std", " Packet Length Variance", "FIN Flag Count",
    " SYN Flag Count", " RST Flag Count", " PSH Flag Count", " ACK Flag Count",
    " URG Flag Count", " CWE Flag Count", " ECE Flag Count", " Down/Up Ratio",
    " Average Packet Size", " Avg Fwd Segment Size", " Avg Bwd Segment Size",
    " Fwd Header Length.1", "Fwd Avg Bytes/Bulk", " Fwd Avg Packets/Bulk",
    " Fwd Avg Bulk Rate", " Bwd Avg Bytes/Bulk", " Bwd Avg Packets/Bulk", "Bwd Avg Bulk Rate",
    "Subflow Fwd Packets", " Subflow Fwd Bytes", " Subflow Bwd Packets", " Subflow Bwd Bytes",
    "Init_Win_bytes_forward", " Init_Win_bytes_backward", " act_data_pkt_fwd",
    " min_seg_size_forward", "Active Mean", " Active Std", " Active Max", " Active Min",
    "Idle Mean", " Idle Std", " Idle Max", " Idle Min",
]


def clean_name(raw: str) -> str:
    """Trim a raw name and turn every ``/``, space and ``.`` into ``_``; case is kept."""
    return raw.strip().replace("/", "_").replace(" ", "_").replace(".", "_")


FEATURES = [clean_name(n) for n in RAW_FEATURE_NAMES]

# The eight features the dashboard and the read API show, then the prediction.
SUMMARY_FEATURES = [
    "Destination_Port", "Flow_Duration", "Total_Fwd_Packets", "Total_Backward_Packets",
    "Fwd_Header_Length", "Bwd_Header_Length", "Fwd_Packets_s", "Bwd_Packets_s",
]
PREDICTION = "prediction"
SUMMARY_FIELDS = SUMMARY_FEATURES + [PREDICTION]

LABEL = "Label"
LABEL_INDEX = "label_index"
WEIGHT = "weight"

# Column names the fitted pipeline adds; all but ``prediction`` are ML vectors.
RAW_VECTOR = "raw_features"
SCALED_VECTOR = "features"

# The message envelope of the flow topic (the broker's record layout).
MESSAGE_KEY = ["topic", "partition", "offset"]
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def raw_flow_schema(raw_names: list[str] | None = None) -> T.StructType:
    """Struct of nullable doubles keyed by raw wire names, for parsing payloads."""
    names = RAW_FEATURE_NAMES if raw_names is None else raw_names
    return T.StructType([T.StructField(n, T.DoubleType()) for n in names])
