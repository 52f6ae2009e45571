"""Write daily rate files to a landing directory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.operators.requests import RATES_FOLDER
from tradetally.sinks.layout import repartition_for_write


def write_rate_days(
    rates: DataFrame, landing_dir: str, num_rows: int | None = None
) -> None:
    """Write (symbol, rate, date) as newline-delimited JSON, partitioned by `snapshot_date`.

    Partitions present in `rates` are fully overwritten, but only after every task succeeds; other partitions are
    untouched. Rows are partitioned by the requested date rather than the quote date, so a stale quote cannot
    overwrite another day. Very large partitions are split across multiple files.
    """
    line = F.to_json(F.struct("symbol", "rate", "date"), {"ignoreNullFields": "false"})
    # Spark writes infinity as a string, which a strict load would reject. 1e999 overflows to infinity when read.
    infinite_rate_line = F.regexp_replace(
        line, '"rate":"(-?)Infinity"', r'"rate":$1\1e999'
    )
    line = F.when(F.abs("rate") == math.inf, infinite_rate_line).otherwise(line)
    df = rates.select("snapshot_date", "symbol", "rate", "date")
    (
        repartition_for_write(df, "snapshot_date", num_rows)
        .select("snapshot_date", line.alias("line"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        # Only the CSV writer lets us set a .json extension. JSON has no raw control characters, so nothing is quoted.
        .options(extension="json", sep="\x01", quote="\x02", escape="\x02")
        .csv(f"{landing_dir}/{RATES_FOLDER}")
    )
