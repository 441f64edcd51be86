"""Jobs that decode packets and aggregate them into flows."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import packets
from flowwarden.sources import pcap
from flowwarden.sources.tables import read_table


def decode_pcap_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pcap files into one typed row per packet, skipping corrupt data."""
    return pcap.decode(read_table(spark, data_dir, "pcap_files"))


def packet_inter_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each packet's position and inter-arrival time within its capture."""
    return packets.with_inter_arrival_times(read_table(spark, data_dir, "packets"))


def capture_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each capture into the 64 base features, with all its packets counted as forward."""
    return packets.capture_flows(read_table(spark, data_dir, "packets"))


def session_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 64 base features per unidirectional session, splitting on inactivity gaps over one minute."""
    return packets.session_flows(read_table(spark, data_dir, "packets"))


def two_way_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward and backward features per capture, matching the flow meters used for the training data."""
    return packets.bidirectional_flows(read_table(spark, data_dir, "packets"))
