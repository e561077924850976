"""Decompose each user's log-odds into feature contributions using the decision path through each tree.

Each node stores the mean prediction of the training rows that reached it. The change in that mean at a split is
attributed to the split feature, so a user's contributions plus the root means sum exactly to the prediction.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.quoting import literal
from riskloom.model import tree_paths
from riskloom.model.cross_validation import ModelSet
from riskloom.model.vectors import SANITIZED_VALUES_SQL, to_vectors
from riskloom.operators.packed import VALUES, PackedFeatures
from riskloom.operators.reshape import union_by_name, with_expressions
from riskloom.runtime import storage
from riskloom.schema import USER

cloudpickle.register_pickle_by_value(tree_paths)

BASE = "(base)"

# MLlib's margin is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


def explain(models: ModelSet, packed: PackedFeatures) -> DataFrame:
    """Return one row per user and ``feature`` with a non-zero contribution, plus a ``(base)`` row for the bias term.

    A user's ``contribution`` values sum to their mean log-odds across ``models``, which must already be saved.
    Every row includes the per-model probabilities. ``feature_value`` is null for missing values.
    """
    nodes = _load_tree_nodes(models, packed.positions(models.features))
    broadcast_nodes = models.spark.sparkContext.broadcast(nodes)

    @F.arrow_udf("array<struct<position: bigint, contribution: double>>")
    def explain_batch(values: pa.Array) -> pa.Array:
        contribs = tree_paths.path_contributions(
            broadcast_nodes.value, values.flatten().to_numpy().reshape(len(values), -1)
        )
        row_idx, feature_idx = np.nonzero(contribs)
        entries = pa.StructArray.from_arrays(
            [feature_idx, contribs[row_idx, feature_idx]], ["position", "contribution"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(values) + 1)).astype(np.int32),
            entries,
        )

    input_df = with_expressions(
        packed.rows, {"given": VALUES, "as_seen": SANITIZED_VALUES_SQL}
    )
    scored_df = models.score(
        to_vectors(PackedFeatures(input_df, packed.features), models.features)
    ).drop("prob")
    bias = float(nodes["value"][nodes["roots"]].sum())
    bias_sql = f"struct({len(packed.features)}L AS position, {bias!r}D AS contribution)"
    contribs_df = scored_df.withColumn("credits", explain_batch("as_seen")).selectExpr(
        "*", f"inline(array_append(credits, {bias_sql}))"
    )
    return contribs_df.selectExpr(
        USER,
        f"array({', '.join(map(literal, [*packed.features, BASE]))})[position] AS feature",
        "get(given, int(position)) AS feature_value",
        "contribution",
        *(column for column in scored_df.columns if column.startswith("prob_")),
    )


def _load_tree_nodes(
    models: ModelSet, positions: Sequence[int]
) -> dict[str, np.ndarray]:
    """Load all nodes of the saved MLlib models, scaling values to mean log-odds and mapping features to ``positions``."""
    nodes_df = union_by_name(
        models.spark.read.parquet(
            storage.join_path(member.location, "data")
        ).selectExpr(
            f"{model_idx} AS model",
            "treeID AS tree",
            "nodeData.id",
            "nodeData.prediction",
            "nodeData.leftChild",
            "nodeData.rightChild",
            "nodeData.split.featureIndex",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        )
        for model_idx, member in enumerate(models.members)
    )
    table = nodes_df.toArrow().sort_by(
        [(key, "ascending") for key in ("model", "tree", "id")]
    )
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    weights = np.concatenate(
        [member.model.treeWeights for member in models.members]
    ) / len(models.members)
    root_idx = np.arange(len(table)) - nodes["id"]
    return {
        "roots": np.unique(root_idx),
        "feature": np.where(
            nodes["featureIndex"] < 0, -1, np.array(positions)[nodes["featureIndex"]]
        ),
        "threshold": nodes["threshold"],
        "left": root_idx + nodes["leftChild"],
        "right": root_idx + nodes["rightChild"],
        "value": _LOG_ODDS_PER_MARGIN
        * nodes["prediction"]
        * weights[np.cumsum(nodes["id"] == 0) - 1],
    }
