"""Answers to logged prompts: each prompt's generated SQL runs over the published
tables, apart from the others, so that one failing statement stops no other."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators.serving import ADHOC_LIMIT, PUBLISHED_TABLES, foreign_relations

# Statements that run at the same time, and answers that are written at once.
AT_ONCE = 8
ANSWERS_PER_WRITE = 200
ANSWERS = "cleaned_sql string, status string, row_count int, rows array<string>"
# The statements' dialect: double quotes enclose names.
DIALECT = {"spark.sql.ansi.enabled": "true", "spark.sql.ansi.doubleQuotedIdentifiers": "true"}
# A literal, or the schema name before a published table.
_SCHEMA_PREFIX = re.compile(r"""('(?:[^']|'')*')|(?<![\w."])(?:public|"public")\s*\.\s*(?="?(?:""" + "|".join(PUBLISHED_TABLES) + r""")\b)""", re.I)
_LITERAL = re.compile(r"'(?:[^']|'')*'")
# Functions that call code outside the query, which could read anything.
_OUTSIDE = re.compile(r"\b(?:try_)?(?:reflect|java_method)\b[\"`]?\s*\(", re.I)


def answer(session: SparkSession, cleaned_sql: str) -> tuple[str, str, int | None, list[str] | None]:
    """Status, number of rows and rows (JSON objects) of one allowed statement.

    session: holds the published tables as its only views, in DIALECT."""
    # The parser takes its settings from the thread's active session.
    SparkSession._get_j_spark_session_class(session._jvm).setActiveSession(session._jsparkSession)
    try:
        sql = _SCHEMA_PREFIX.sub(lambda m: m[1] or "", cleaned_sql)
        if _OUTSIDE.search(_LITERAL.sub("''", sql)) or foreign_relations(session, sql):
            return cleaned_sql, "failed", None, None
        result = session.sql(sql).limit(ADHOC_LIMIT)
        last = {name: i for i, name in enumerate(result.columns)}  # of equal names the last counts
        numbered = result.toDF(*(f"c{i}" for i in range(len(result.columns))))
        record = F.struct(*(F.col(f"c{i}").alias(name) for name, i in last.items()))
        rows = [r[0] for r in numbered.select(F.to_json(record, {"ignoreNullFields": "false"})).collect()]
        return cleaned_sql, "answered", len(rows), rows
    except PySparkException:  # not valid, or failed on the data
        return cleaned_sql, "failed", None, None


def prompt_answers(audit: DataFrame, session: SparkSession, folder: str) -> DataFrame:
    """One row per audited statement: query_id, status (rejected by the gate,
    failed or answered), row_count and rows, at most 200 in the statement's order.

    audit: rows of sql_audit.  Statements are run once however often they were
    logged, a few at a time.  Their answers are written to the new folder as they
    come, so the driver never holds more than a few hundred."""
    for key, value in DIALECT.items():
        session.conf.set(key, value)
    spark = audit.sparkSession
    statements = audit.where("allowed").select("cleaned_sql").distinct().toLocalIterator()
    spark.createDataFrame([], ANSWERS).write.parquet(folder)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for batch in _batches(r["cleaned_sql"] for r in statements):
            found = list(pool.map(lambda sql: answer(session, sql), batch))
            spark.createDataFrame(found, ANSWERS).write.mode("append").parquet(folder)
    answers = spark.read.schema(ANSWERS).parquet(folder)
    answered = audit.where("allowed").join(answers, "cleaned_sql").select("query_id", "status", "row_count", "rows")
    refused = audit.where("not allowed").select("query_id", F.lit("rejected").alias("status"), F.lit(None).cast("int"), F.lit(None).cast("array<string>"))
    return answered.union(refused)


def _batches(statements: Iterator[str]) -> Iterator[list[str]]:
    while batch := list(islice(statements, ANSWERS_PER_WRITE)):
        yield batch
