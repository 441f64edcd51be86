"""Flow feature names, the column groups dropped during cleaning, and the approved labels.

Files, request bodies and stored models use the casing below; tables and results use lowercase names.
"""

# Per-connection flow meter measurements, in canonical order. Times are in microseconds, lengths in bytes.
BASE_FEATURES = (
    "Destination_Port",
    "Protocol",
    "Flow_Duration",
    "Total_Fwd_Packets",
    "Total_Backward_Packets",
    "Total_Length_of_Fwd_Packets",
    "Total_Length_of_Bwd_Packets",
    "Fwd_Packet_Length_Max",
    "Fwd_Packet_Length_Min",
    "Fwd_Packet_Length_Mean",
    "Fwd_Packet_Length_Std",
    "Bwd_Packet_Length_Max",
    "Bwd_Packet_Length_Min",
    "Bwd_Packet_Length_Mean",
    "Bwd_Packet_Length_Std",
    "Flow_Bytes_s",
    "Flow_Packets_s",
    "Flow_IAT_Mean",
    "Flow_IAT_Std",
    "Flow_IAT_Max",
    "Flow_IAT_Min",
    "Fwd_IAT_Total",
    "Fwd_IAT_Mean",
    "Fwd_IAT_Std",
    "Fwd_IAT_Max",
    "Fwd_IAT_Min",
    "Bwd_IAT_Total",
    "Bwd_IAT_Mean",
    "Bwd_IAT_Std",
    "Bwd_IAT_Max",
    "Bwd_IAT_Min",
    "Fwd_PSH_Flags",
    "Fwd_URG_Flags",
    "Fwd_Header_Length",
    "Bwd_Header_Length",
    "Fwd_Packets_s",
    "Bwd_Packets_s",
    "Min_Packet_Length",
    "Max_Packet_Length",
    "Packet_Length_Mean",
    "Packet_Length_Std",
    "Packet_Length_Variance",
    "FIN_Flag_Count",
    "SYN_Flag_Count",
    "RST_Flag_Count",
    "PSH_Flag_Count",
    "ACK_Flag_Count",
    "URG_Flag_Count",
    "CWE_Flag_Count",
    "ECE_Flag_Count",
    "Down_Up_Ratio",
    "Average_Packet_Size",
    "Init_Win_bytes_forward",
    "Init_Win_bytes_backward",
    "act_data_pkt_fwd",
    "min_seg_size_forward",
    "Active_Mean",
    "Active_Std",
    "Active_Max",
    "Active_Min",
    "Idle_Mean",
    "Idle_Std",
    "Idle_Max",
    "Idle_Min",
)

# Domain features computed from the base features, in canonical order.
DERIVED_FEATURES = (
    "Fwd_to_Bwd_Packet_Ratio",
    "Fwd_to_Bwd_Byte_Ratio",
    "Avg_Fwd_Packet_Payload",
    "SYN_no_ACK_Indicator",
    "RST_Density",
    "Log_Flow_Duration",
    "Flow_Packet_Density",
)

MODEL_FEATURES = BASE_FEATURES + DERIVED_FEATURES
FEATURE_INDEX = {name: index for index, name in enumerate(MODEL_FEATURES)}

# Columns that identify a flow; a model trained on them would overfit to specific hosts and times.
METADATA_COLUMNS = (
    "Flow_ID",
    "Source_IP",
    "Source_Port",
    "Destination_IP",
    "Timestamp",
)

# Columns that flow meters always set to zero.
CONSTANT_COLUMNS = (
    "Bwd_PSH_Flags",
    "Bwd_URG_Flags",
    "Fwd_Avg_Bytes_Bulk",
    "Fwd_Avg_Packets_Bulk",
    "Fwd_Avg_Bulk_Rate",
    "Bwd_Avg_Bytes_Bulk",
    "Bwd_Avg_Packets_Bulk",
    "Bwd_Avg_Bulk_Rate",
)

# Columns that duplicate a base feature.
DUPLICATE_COLUMNS = (
    "Subflow_Fwd_Packets",
    "Subflow_Bwd_Packets",
    "Subflow_Fwd_Bytes",
    "Subflow_Bwd_Bytes",
    "Avg_Fwd_Segment_Size",
    "Avg_Bwd_Segment_Size",
    "Fwd_Header_Length_duplicated_0",
    "Fwd_Header_Length_1",
)

LABEL = "Label"

# String columns of a flow file; all others are numeric.
TEXT_COLUMNS = ("Flow_ID", "Source_IP", "Destination_IP", "Timestamp", LABEL)

# Required columns; a flow file missing any of them is rejected.
MANDATORY_COLUMNS = (
    "Flow_Duration",
    "Total_Fwd_Packets",
    "Total_Backward_Packets",
    "Total_Length_of_Fwd_Packets",
    "Total_Length_of_Bwd_Packets",
    "Flow_Bytes_s",
    "Flow_Packets_s",
    LABEL,
)

BENIGN = "BENIGN"

# Benign traffic and the known attack families. Flow meters spell the web attack labels in two ways.
APPROVED_LABELS = (
    BENIGN,
    "DDoS",
    "PortScan",
    "Bot",
    "Infiltration",
    "FTP-Patator",
    "SSH-Patator",
    "DoS slowloris",
    "DoS Slowhttptest",
    "DoS Hulk",
    "DoS GoldenEye",
    "Heartbleed",
    "Web Attack \x96 Brute Force",
    "Web Attack \x96 XSS",
    "Web Attack \x96 Sql Injection",
    "Web Attack  Brute Force",
    "Web Attack  XSS",
    "Web Attack  Sql Injection",
)

# IP protocol numbers.
TCP = 6
UDP = 17

BASE_COLUMNS = tuple(name.lower() for name in BASE_FEATURES)
DERIVED_COLUMNS = tuple(name.lower() for name in DERIVED_FEATURES)
MODEL_COLUMNS = BASE_COLUMNS + DERIVED_COLUMNS

# DoubleType columns of the typed flow table, which keeps only one of the duplicate header length columns.
MEASURE_COLUMNS = tuple(
    name.lower() for name in BASE_FEATURES + CONSTANT_COLUMNS + DUPLICATE_COLUMNS[:-1]
)
