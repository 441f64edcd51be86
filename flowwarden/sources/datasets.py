"""Read and write cleaned datasets, built from raw flow files or loaded incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.names import quoted
from flowwarden.operators import cleaning, features, validation
from flowwarden.schema import BASE_FEATURES
from flowwarden.sources import captures, files
from flowwarden.sources.parts import PartTable
from flowwarden.sources.workspace import staged


@dataclass(frozen=True)
class Prepared:
    """Summary counts for a stored dataset. ``status`` is ``success`` if newly built, otherwise ``cached``."""

    status: str
    total_records: int
    total_columns: int
    attacks: int
    benign: int


def prepare(
    spark: SparkSession,
    source: str | Sequence[str],
    output_path: str,
    force: bool = False,
) -> Prepared:
    """Validate, clean and deduplicate raw flow files into Snappy Parquet, unless the output already exists.

    With ``force``, the existing dataset stays readable until its replacement is complete. Raises
    ``FileNotFoundError`` if there are no flow files and ``ValidationError`` for invalid columns or labels.
    """
    return prepare_from_listing(
        spark,
        lambda: captures.with_headers(captures.find_files(spark, source)),
        output_path,
        force,
    )


def prepare_from_listing(
    spark: SparkSession,
    get_listing: Callable[[], DataFrame],
    output_path: str,
    force: bool = False,
) -> Prepared:
    """Like ``prepare``, for the files and headers returned by ``get_listing``. Each file is parsed only once."""
    table = PartTable(spark, output_path)
    if table.exists() and not force:
        status, stored_df = "cached", table.read()
    else:
        reader = captures.FlowFileReader(get_listing())
        if not reader.columns:
            raise FileNotFoundError("no CSV files")
        validation.require_columns(reader.columns)
        with staged(
            reader.read(
                [
                    name
                    for name in reader.columns
                    if name not in cleaning.USELESS_COLUMNS
                ]
            )
        ) as raw_df:
            validation.require_known_labels(raw_df)
            status, stored_df = "success", table.replace(
                cleaning.clean_with_source_columns(raw_df)
            )
    counts = validation.class_balance(stored_df).first()
    return Prepared(
        status,
        counts["total_records"],
        len(stored_df.columns),
        counts["attacks"],
        counts["benign"],
    )


def merge_load(table: PartTable, flows: DataFrame, **marks: int) -> None:
    """Clean a batch of typed flows, add ``marks`` as literal columns and append the records not yet in the table."""
    clean_df = cleaning.clean(flows).withColumns(
        {name: F.lit(value) for name, value in marks.items()}
    )
    table.append(
        cleaning.filter_new_records(clean_df, table.read())
        if table.exists()
        else clean_df
    )


def deduplicate_with_record_id(df: DataFrame) -> DataFrame:
    """Add ``record_id`` as a hash of all columns if it is missing. Input rows are assumed to be distinct."""
    return (
        df
        if "record_id" in df.columns
        else df.withColumn("record_id", F.xxhash64(*map(quoted, df.columns)))
    )


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored dataset and conform it to the clean flow record schema used for training.

    Supports datasets written by incremental loads, a stream or ``prepare``. Base features missing from
    prepared files are filled with their defaults.
    """
    table = PartTable(spark, path)
    stored_df = deduplicate_with_record_id(
        table.read() if table.exists() else spark.read.parquet(files.literal_path(path))
    )
    if dict(stored_df.dtypes).get("features") != "array<double>":
        aligned_df = features.align_features(
            stored_df, "record_id", "label", "is_attack"
        )
        stored_df = aligned_df.withColumn(
            "features", F.slice("features", 1, len(BASE_FEATURES))
        )
    return stored_df.select("record_id", "features", "label", "is_attack")
