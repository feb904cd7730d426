"""Jobs over delivered CSV files: header-checked scans, ingestion and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import sources
from leadlens.operators import ingest
from leadlens.session import run_folder
from leadlens.specs import LEADS, SALES


def _scan(spark: SparkSession, folder: str, feed: str, output: str | None) -> DataFrame:
    drops = sources.csv_drops(spark, folder)
    output = output or run_folder(spark, f"{feed}-scan")
    ingest.rejected_files(drops.filter(F.col("feed") == feed)).write.parquet(f"{output}/rejected_files")
    return ingest.csv_scan(drops, feed)


def leads_csv_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rows of every lead file with the exact lead header, one per non-empty data line.

    Lists the other files in ``rejected_files`` under ``output``, by default a new run folder.
    """
    return _scan(spark, folder, "new_leads", output)


def sales_csv_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rows of every sales file with the exact sales header; lists the others as :func:`leads_csv_scan` does."""
    return _scan(spark, folder, "sales", output)


def rejected_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file whose header is wrong, with the first header cell that differs."""
    return ingest.rejected_files(sources.csv_drops(spark, folder))


def csv_drop_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ingest every delivery into ``output`` and return the per-delivery ledger.

    Give the same ``output`` each time, so that files delivered again later are
    recognised; without one, a new run folder is used.
    """
    return ingest.ingest(sources.csv_drops(spark, folder), output or run_folder(spark, "ingest"))


def csv_drop_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line ingestion does not accept, with its reason."""
    drops = sources.csv_drops(spark, folder)
    status = ingest.delivery_status(drops)
    return ingest.quarantine(ingest.line_verdicts(drops, status))


# DuckDB SQL stating what the delivery jobs return.  Lines are
# split at commas that follow an even number of quotes: the text between
# quotes alternates outside/inside, so commas are marked only in the odd
# (outside) pieces.
_RAW_CELLS = (
    "string_split(array_to_string(list_transform(string_split(line, '\"'), "
    "lambda seg, i: CASE WHEN i % 2 = 1 THEN replace(seg, ',', chr(1)) ELSE seg END), '\"'), chr(1))"
)
_UNQUOTE = (
    "lambda c: CASE WHEN c = '' THEN NULL ELSE "
    "replace(regexp_replace(c, '\"((?:[^\"]|\"\")*)(?:\"|$)', '\\1', 'g'), '\"\"', '\"') END"
)


def _header_list(spec) -> str:
    return "[" + ", ".join("'" + h.replace("'", "''") + "'" for h in spec.headers) + "]"


_LINES = f"""
lines AS (SELECT *, {_RAW_CELLS} AS raw FROM csv_drops),
parsed AS (SELECT *, list_transform(raw, {_UNQUOTE}) AS cells FROM lines),
heads AS (SELECT delivery_id,
                 COALESCE(CASE feed WHEN 'new_leads' THEN cells = {_header_list(LEADS)}
                                    WHEN 'sales' THEN cells = {_header_list(SALES)} ELSE false END, false) AS ok
          FROM parsed WHERE line_no = 1),
deliv AS (SELECT delivery_id, MIN(file_name) AS file_name, MIN(feed) AS feed, MIN(arrived_at) AS arrived_at,
                 COUNT(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
          FROM csv_drops GROUP BY delivery_id),
status AS (SELECT d.*, CASE WHEN row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) > 1
                            THEN 'duplicate' WHEN NOT COALESCE(h.ok, false) THEN 'rejected' ELSE 'accepted' END AS status
           FROM deliv d LEFT JOIN heads h USING (delivery_id)),
verdict AS (SELECT p.line_id, p.delivery_id, s.file_name, p.line_no, p.line, s.status,
                   CASE WHEN s.status = 'rejected' THEN 'bad_header'
                        WHEN (length(p.line) - length(replace(p.line, '\"', ''))) % 2 = 1 THEN 'bad_quotes'
                        WHEN len(p.raw) <> CASE s.feed WHEN 'new_leads' THEN {len(LEADS.columns)} ELSE {len(SALES.columns)} END
                        THEN 'cell_count' END AS reason
            FROM parsed p JOIN status s USING (delivery_id)
            WHERE p.line_no > 1 AND p.line <> '' AND s.status <> 'duplicate')
"""


def _scan_sql(feed: str, spec) -> str:
    cols = ", ".join(f"p.cells[{i + 1}] AS {c}" for i, c in enumerate(spec.columns))
    return (
        f"WITH {_LINES.strip()}\nSELECT p.delivery_id, p.line_no, {cols} FROM parsed p "
        f"JOIN heads h USING (delivery_id) WHERE h.ok AND p.feed = '{feed}' AND p.line_no > 1 AND p.line <> ''"
    )


LEADS_CSV_SCAN_SQL = _scan_sql("new_leads", LEADS)
SALES_CSV_SCAN_SQL = _scan_sql("sales", SALES)
CSV_DROP_INGEST_SQL = (
    f"WITH {_LINES.strip()}\nSELECT s.delivery_id, s.file_name, s.feed, s.status, s.data_lines, "
    "COUNT(v.line_id) FILTER (WHERE v.reason IS NULL) AS good_rows, "
    "COUNT(v.line_id) FILTER (WHERE v.reason IS NOT NULL) AS quarantined_rows "
    "FROM status s LEFT JOIN verdict v USING (delivery_id) "
    "GROUP BY s.delivery_id, s.file_name, s.feed, s.status, s.data_lines"
)
CSV_DROP_QUARANTINE_SQL = (
    f"WITH {_LINES.strip()}\nSELECT line_id, delivery_id, file_name, line_no, reason, line FROM verdict "
    "WHERE reason IS NOT NULL"
)
