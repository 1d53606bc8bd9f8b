"""Jobs that run the standard analysis queries against the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from playmart.config import Settings
from playmart.jobs.etl import run_etl
from playmart.jobs.reset import reset_warehouse
from playmart.plans.questions import QUESTIONS, TOP_K, StoredStar, all_answers
from playmart.sources.warehouse import Warehouse
from playmart.tables import STAR_TABLES, TIME


def read_star_schema(warehouse: Warehouse, through_time: bool = False) -> StoredStar:
    """Read the star schema, optionally with the time dimension. Raises if a table is missing."""
    tables = {spec.name: warehouse.table(spec.name) for spec in STAR_TABLES}
    if not through_time:
        del tables[TIME.name]
    return StoredStar(**{name: table.read_for_join() for name, table in tables.items()})


def run_analysis(
    spark: SparkSession, settings: Settings, k: int = TOP_K, through_time: bool = False
) -> DataFrame:
    """Answer the four standard questions in order, with the question text. Errors fail the job.

    With ``through_time``, hours come from the time dimension, so its duplicate rows are counted.
    """
    answers = all_answers(
        read_star_schema(Warehouse(spark, settings.warehouse), through_time), k
    )
    question_text = get(
        lit([question.wording for question in QUESTIONS]), col("question") - 1
    )
    sorted_answers = answers.orderBy("question", "rank").limit(len(QUESTIONS) * k)
    return sorted_answers.select(
        "question", question_text.alias("wording"), "rank", "label", "total"
    )


def files_to_answers(
    spark: SparkSession, settings: Settings, strict: bool = False, k: int = TOP_K
) -> tuple[DataFrame, DataFrame]:
    """Reset, load and analyse the warehouse. Return the load report and the answers."""
    settings.require("log_data", "song_data", "log_paths")
    reset_warehouse(spark, settings)
    load_report = run_etl(spark, settings, strict)
    return load_report, run_analysis(spark, settings, k)
