"""Column groups of the packet table and of the model input."""

FRAME_KEY = ("source_file", "frame_number")
EXPORT_KEY = ("export_file", "line_no")
OUTPUT_KEY = ("run_id", "sample_idx")

# Packet export schema, in file order: CSV header name to Spark type.
EXPORT_FIELDS = {
    "frame.time_epoch": "decimal(19,9)",
    "frame.len": "int",
    "frame.time_delta": "double",
    "frame.time_delta_displayed": "double",
    "eth.src": "string",
    "ip.src": "string",
    "ip.proto": "int",
    "ip.len": "int",
    "ip.ttl": "int",
    "ip.flags.df": "int",
    "ip.dsfield.dscp": "int",
    "tcp.srcport": "int",
    "tcp.dstport": "int",
    "tcp.len": "int",
    "tcp.hdr_len": "int",
    "tcp.flags": "string",
    "tcp.window_size_value": "int",
    "udp.srcport": "int",
    "udp.dstport": "int",
    "udp.length": "int",
    "frame.protocols": "string",
}

# Table columns use underscores, because Spark parses a dot as struct field access.
CSV_NAMES = {field.replace(".", "_"): field for field in EXPORT_FIELDS}
PACKET_COLUMNS = tuple(CSV_NAMES)

GAP_COLUMNS = ("frame_time_delta", "frame_time_delta_displayed")
ADDRESS_COLUMNS = ("eth_src", "ip_src", "ip_dst")

# Context columns identify a scored packet. They are never used as features.
CONTEXT_COLUMNS = ("frame_time_epoch", "eth_src", "ip_src")

# These three columns are replaced by the indicator columns during feature encoding.
ENCODED_COLUMNS = ("ip_proto", "tcp_flags", "frame_protocols")
INDICATOR_COLUMNS = (
    "is_icmp",
    "is_igmp",
    "is_tcp",
    "is_udp",
    "tcp_fin",
    "tcp_syn",
    "tcp_rst",
    "tcp_psh",
    "tcp_ack",
    "tcp_urg",
    "is_ssdp",
    "is_tls",
    "is_dns",
)
NUMERIC_COLUMNS = tuple(
    name for name in PACKET_COLUMNS if name not in CONTEXT_COLUMNS + ENCODED_COLUMNS
)

# The 28 model features, in order. Models select these columns, so keys and split columns cannot leak in.
FEATURE_COLUMNS = NUMERIC_COLUMNS + INDICATOR_COLUMNS

# IP protocol numbers.
ICMP, IGMP, TCP, UDP = 1, 2, 6, 17

# Fallback class for flows whose source is not in the inventory, and for low-confidence predictions.
UNKNOWN_CLASS = "unknown"
