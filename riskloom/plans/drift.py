"""Measure data drift as the share of a batch's values not seen during fitting, to indicate when to retrain."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import recipe
from riskloom.functions.categories import fill_null
from riskloom.functions.quoting import identifier
from riskloom.operators import pivots
from riskloom.operators.dictionaries import (
    Dictionaries,
    free_text_sentinels,
    nominal_sentinels,
)
from riskloom.operators.embeddings import Embeddings
from riskloom.operators.lookup import join_many_to_one
from riskloom.operators.reshape import aggregate, melt, union_by_name
from riskloom.operators.tokens import TokenCounts, count_tokens
from riskloom.plans.cohort import Cohort
from riskloom.runtime.measured import SizedTable
from riskloom.runtime.parallel import run_in_parallel
from riskloom.runtime.workspace import materialize, scratch_scope
from riskloom.schema import USER

_VALUE_KEYS = ["column_name", "value"]


def fit_and_save_known_values(cohort: Cohort, fit_dir: str) -> None:
    """Fit and save only the dictionaries, categories and token vocabulary, in the same format as a trained model."""
    spark = cohort.profiles.sparkSession
    sentinels = nominal_sentinels() | free_text_sentinels(cohort.profiles)
    with scratch_scope(spark):
        run_in_parallel(
            spark,
            lambda: Dictionaries.fit(cohort.profiles, sentinels).save(fit_dir),
            lambda: pivots.save_categories(
                spark, pivots.fit_categories(cohort.transactions), fit_dir
            ),
            lambda: Embeddings.fit(TokenCounts.of(cohort.operations)).save(fit_dir),
        )


def report_unseen_values(spark: SparkSession, fit_dir: str, batch: Cohort) -> DataFrame:
    """Return one row per column and distinct value or token in the batch, with its counts and an ``unseen`` flag.

    Each row also includes its column's share of unseen occurrences and share of users with any unseen value.
    """
    dictionaries = Dictionaries.load(spark, fit_dir)
    categories = pivots.load_categories(spark, fit_dir)
    records = [
        dict(zip(_VALUE_KEYS, (column, value)))
        for column, values in categories.items()
        for value in values
    ]
    known_values = union_by_name(
        [
            dictionaries.table.rows.select(*_VALUE_KEYS),
            spark.createDataFrame(
                pa.Table.from_pylist(
                    records, pa.schema(dict.fromkeys(_VALUE_KEYS, pa.string()))
                )
            ),
            Embeddings.load(spark, fit_dir).table.rows.selectExpr(
                "column_name", "token AS value"
            ),
        ]
    )
    counts_by_source = {
        "profile": _count_values(batch.profiles, dictionaries.sentinels),
        "category": _count_values(
            batch.transactions, dict.fromkeys(categories, recipe.MISSING_CATEGORY)
        ),
        "token": count_tokens(batch.operations).toDF(USER, *_VALUE_KEYS, "occurrences"),
    }
    lookup = SizedTable.materialize(
        known_values.withColumn("unseen", F.lit(False)), "known_values"
    )
    counts = union_by_name(
        df.withColumn("source", F.lit(source))
        for source, df in counts_by_source.items()
    )
    flagged = materialize(
        join_many_to_one(counts, lookup, _VALUE_KEYS, USER).fillna(True, "unseen"),
        "judged_values",
    )

    # Rows with a null value are only placeholders for users whose operations have no tokens.
    total_sql, unseen_sql = (
        f"sum(if(value IS NOT NULL AND {cond}, occurrences, 0))"
        for cond in ("true", "unseen")
    )
    per_user = aggregate(
        flagged, ["column_name", USER], {"found": total_sql, "new": unseen_sql}
    )
    shares = {
        "unseen_share": "try_divide(sum(new), sum(found))",
        "unseen_user_share": "count_if(new > 0) / count(1)",
    }
    count_exprs = {"occurrences": "sum(occurrences)", "users": "count(1)"}
    per_value = aggregate(
        flagged.filter("value IS NOT NULL"),
        ["source", *_VALUE_KEYS, "unseen"],
        count_exprs,
    )
    per_column = F.broadcast(aggregate(per_user, ["column_name"], shares))
    return per_value.join(per_column, "column_name").select(*per_value.columns, *shares)


def _count_values(df: DataFrame, sentinels: Mapping[str, str]) -> DataFrame:
    melted = melt(
        df,
        [USER],
        {c: fill_null(identifier(c), sentinel) for c, sentinel in sentinels.items()},
        *_VALUE_KEYS,
    )
    return aggregate(melted, [USER, *_VALUE_KEYS], {"occurrences": "count(1)"})
