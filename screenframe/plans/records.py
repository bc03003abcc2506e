"""CSV records that run over several lines, put together again.

A record goes on while a quote is open, which is after an odd number of
quotes.  So the lines that matter are found by counting, in narrow rows,
the lines with an odd number of quotes before each one.  The counts are made
in blocks of lines, so that one very long file is spread over many tasks, and
only the lines of broken records have their text fetched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenframe.config import MAX_BROADCAST_ROWS
from screenframe.functions.csv_fields import clean_line
from screenframe.operators.joins import broadcast_if_within
from screenframe.plans.screen import Screen, both_listings_sql
from screenframe.sources import matrix

LINES_PER_BLOCK = 65_536
OPEN_QUOTE = "open_quote"


def broken_lines(lines: DataFrame, block: int = LINES_PER_BLOCK) -> DataFrame:
    """The lines of records that run over several lines: file_id, line_no, record (a number within the file), odd."""
    text = F.col("line")
    odd = ((F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2).alias("odd")
    counted = lines.select("file_id", "line_no", odd, F.floor(F.col("line_no") / block).alias("block"))
    affected = counted.where("odd = 1").select("file_id").distinct()
    counted = counted.join(affected, "file_id", "left_semi")
    earlier = (Window.unboundedPreceding, -1)
    blocks = counted.groupBy("file_id", "block").agg(F.sum("odd").alias("n_block")).select(
        "file_id", "block", F.coalesce(F.sum("n_block").over(Window.partitionBy("file_id").orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("n_before")
    )
    within = F.coalesce(F.sum("odd").over(Window.partitionBy("file_id", "block").orderBy("line_no").rowsBetween(*earlier)), F.lit(0))
    before = F.col("n_before") + F.col("n_within")
    placed = counted.withColumn("n_within", within).join(blocks, ["file_id", "block"])
    return placed.where((F.col("odd") == 1) | (before % 2 == 1)).select("file_id", "line_no", F.floor(before / 2).alias("record"), "odd")


def joined_records(lines: DataFrame, broken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The broken records as single lines (file_id, line_no of the first, line), and those with a quote still open at the end."""
    record = ["file_id", "record"]
    ends = broken.groupBy(*record).agg(F.sum("odd").alias("n_odd"), F.min("line_no").alias("first"))
    closed = broken.join(ends.where("n_odd = 2").select(*record, "first"), record)
    part = F.struct("line_no", clean_line(F.col("line")).alias("text"))
    texts = lines.join(broadcast_if_within(closed, MAX_BROADCAST_ROWS), ["file_id", "line_no"]).groupBy("file_id", "first").agg(
        F.array_sort(F.collect_list(part)).alias("parts")
    )
    whole = texts.select("file_id", F.col("first").alias("line_no"), F.array_join("parts.text", "").alias("line"))
    return whole, ends.where("n_odd = 1").select("file_id", F.col("first").alias("line_no"))


def recover(lines: DataFrame, files: DataFrame, block: int = LINES_PER_BLOCK) -> tuple[DataFrame, DataFrame]:
    """The scores of the broken records of ``files``, and the broken records that give none, with the reason.

    A file's first record is its header, whether it is broken or not.  A record
    must fit one text value, like any other line.
    """
    lines = matrix.lines_of(lines, files)
    broken = broadcast_if_within(broken_lines(lines, block), MAX_BROADCAST_ROWS)
    whole, unclosed = joined_records(lines, broken)
    affected = lines.join(broken.select("file_id").distinct(), "file_id", "left_semi")
    heads = affected.where(clean_line(F.col("line")) != "").groupBy("file_id").agg(F.min("line_no").alias("head"))
    first = affected.join(heads, "file_id").where("line_no = head").select("file_id", "head", F.col("line").alias("single"))
    head_lines = first.join(whole, (first["file_id"] == whole["file_id"]) & (F.col("head") == F.col("line_no")), "left").select(
        first["file_id"], F.lit(0).alias("line_no"), F.coalesce("line", "single").alias("line")
    )
    later = whole.join(heads, "file_id").where("line_no > head").select("file_id", "line_no", "line")
    parsed = matrix.parsed_lines(later, matrix.measured_headers(matrix.file_headers(head_lines, files)))
    scores = matrix.long_cells(parsed).select(
        "file_id", F.col("line_no").cast("int").alias("first_line_no"), "gene_pos", "model_id", "gene_symbol", "entrez_id", "dependency_score"
    )
    left_open = unclosed.select("file_id", "line_no", F.lit(None).cast("string").alias("model_id"), F.lit(OPEN_QUOTE).alias("reason"))
    return scores, matrix.rejected_lines(parsed).unionByName(left_open)


def recovered_records_into(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Recover the broken records of both listings; those that give no scores are stored in ``root``/unrecovered."""
    found = {name: recover(s.lines, s.effect_files) for name, s in Screen.with_archive(spark, data_dir).items()}
    scores, rejected = (
        tables[0].unionByName(tables[1])
        for tables in zip(*([df.select(F.lit(name).alias("listing"), "*") for df in both] for name, both in found.items()))
    )
    rejected.write.parquet(f"{root}/unrecovered")
    return scores


def recovered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of records that run over several lines, which reading line by line rejects."""
    return recovered_records_into(spark, data_dir, f"{Screen(spark, data_dir).output_root}/records-{uuid.uuid4().hex[:12]}")


RECOVERED_RECORDS_SQL = "WITH " + both_listings_sql("recovered", r"""
, quotes AS (SELECT *, (length(text) - length(replace(text, '"', ''))) % 2 AS odd FROM raw),
counted AS (
  SELECT *, coalesce(sum(odd) OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM quotes
),
records AS (
  SELECT file_id, min(line_no) AS first_line_no, string_agg(text, '' ORDER BY line_no) AS text
  FROM counted WHERE odd = 1 OR before % 2 = 1 GROUP BY file_id, before // 2 HAVING sum(odd) = 2
),
record_fields AS (
  SELECT file_id, first_line_no,
         list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                     THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM records WHERE first_line_no > 0
)
SELECT r.file_id, r.first_line_no, k.gene_pos, r.fields[1] AS model_id, k.gene_symbol, k.entrez_id,
       CASE WHEN r.fields[k.gene_pos + 1] NOT IN ('', 'NA') THEN CAST(r.fields[k.gene_pos + 1] AS DOUBLE) END AS dependency_score
FROM record_fields r JOIN hdr h USING (file_id) JOIN catalog k USING (file_id)
WHERE len(r.fields) = h.n_fields AND list_bool_and(list_transform(r.fields[2:], lambda c: c IN ('', 'NA', 'NaN')
        OR regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')))
""") + " SELECT * FROM recovered"
