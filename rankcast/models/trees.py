"""Decision trees over binned features, shared by gradient boosting and the random forest.

Rows have an `inputs` array and a random `draw` used for sampling. Within tasks, feature matrices
have shape (n_features, n_rows).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from rankcast.functions.sql import with_expressions
from rankcast.operators.tiles import as_matrix
from rankcast.sources.outputs import Outputs

NUM_BINS = 32
# Number of rows sampled to compute the bin edges.
_EDGE_SAMPLE_ROWS = 20_000
_MIN_SPLIT_GAIN = 1e-9
_UPPER_NODES = 63
_ROWS_PER_UPPER_NODE = 256
TREE_SCHEMA = "feature array<bigint>, threshold array<double>, left array<bigint>, gain array<double>, value array<double>"

# Arrays indexed by leaf on the last axis: the split's `gain`, its `candidate` feature, the last bin of the left
# child (`cut`), and the statistics of the left child (`lower`) and of the leaf being split (`whole`).
Splits = dict[str, np.ndarray]


def fit_bin_edges(rows: DataFrame) -> np.ndarray:
    """Compute approximately equal-frequency bin edges per feature, padding unused edges with infinity."""
    # Find the sampling cutoff first; otherwise every partition would return a full sample of inputs.
    max_draw = (
        rows.select("draw")
        .orderBy("draw")
        .limit(_EDGE_SAMPLE_ROWS)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled_df = rows.filter(col("draw") <= max_draw)
    sample = (
        sampled_df.orderBy("draw", "inputs")
        .limit(_EDGE_SAMPLE_ROWS)
        .select("inputs")
        .toArrow()
    )
    columns = as_matrix(sample["inputs"]).T
    edges = np.full((len(columns), NUM_BINS - 1), np.inf)
    for feature_edges, column in zip(edges, columns.astype(np.float32).astype(float)):
        values, counts = np.unique(column, return_counts=True)
        cuts = np.arange(len(values) - 1)
        if len(values) > NUM_BINS:
            cuts = np.unique(
                np.cumsum(counts)[:-2].searchsorted(
                    np.arange(1, NUM_BINS) * len(column) / NUM_BINS
                )
            )
        feature_edges[: len(cuts)] = (values[cuts] + values[cuts + 1]) / 2
    return edges


def to_bins(inputs: pa.Array | pa.ChunkedArray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value in a non-empty column of inputs."""
    return np.array(
        [
            bounds.searchsorted(column)
            for bounds, column in zip(edges, as_matrix(inputs).T)
        ],
        np.uint8,
    )


def find_best_splits(
    histograms: np.ndarray, score_fn: Callable, min_leaf_rows: int
) -> Splits:
    """Find the split with the highest gain for each leaf.

    `histograms[statistic, leaf, candidate, bin]` has the row count as its first statistic, and `score_fn`
    scores a leaf from its statistics.
    """
    left = histograms.cumsum(axis=-1)
    leaves = np.arange(histograms.shape[1])
    total, left = left[..., -1:], left[..., :-1]
    gains = score_fn(left) + score_fn(total - left) - score_fn(total)
    gains[np.minimum(left[0], total[0] - left[0]) < min_leaf_rows] = 0
    candidate, cut = np.divmod(
        gains.reshape(len(leaves), gains.shape[1] * (NUM_BINS - 1)).argmax(axis=1),
        NUM_BINS - 1,
    )
    return {
        "gain": gains[leaves, candidate, cut],
        "candidate": candidate,
        "cut": cut,
        "lower": left[:, leaves, candidate, cut],
        "whole": total[:, leaves, 0, 0],
    }


@dataclass(frozen=True)
class Tree:
    """A binary decision tree stored as parallel arrays indexed by node.

    A row is routed to `left`, or to `left + 1` if its `feature` exceeds the `threshold`. A leaf points
    to itself. `gain` is the training gain of the node's split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, first: int = 0, count: int = 1) -> Tree:
        """Create `count` leaf nodes, numbered from `first`."""
        return cls(
            np.zeros(count, int),
            np.full(count, np.inf),
            np.arange(first, first + count),
            *np.zeros((2, count)),
        )

    def _upper_nodes(self, columns: np.ndarray) -> tuple[np.ndarray, int]:
        """Traverse the top levels and return each row's node and the last node of the level reached.

        With few nodes, comparing a whole column per node is faster than looking up each row's value.
        """
        nodes = np.zeros(columns.shape[1], np.uint8)
        first = 0
        last = 0
        while last < min(
            len(self.left) - 1, _UPPER_NODES, len(nodes) // _ROWS_PER_UPPER_NODE
        ):
            for node in range(first, last + 1):
                if child_offset := int(self.left[node]) - node:
                    goes_right = columns[self.feature[node]] > columns.dtype.type(
                        self.threshold[node]
                    )
                    nodes += (nodes == node).view(np.uint8) * (
                        goes_right.view(np.uint8) + child_offset
                    )
            first = last + 1
            last = self.left[: last + 1].max() + 1
        return nodes, last

    def leaves(self, columns: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index of every row, or only of the given `rows`."""
        nodes, last = self._upper_nodes(columns)
        nodes, rows = (
            (nodes, np.arange(len(nodes))) if rows is None else (nodes.take(rows), rows)
        )
        nodes = nodes.astype(int)
        offsets = self.feature * columns.shape[1]
        while last < len(self.left) - 1:
            nodes = self.left.take(nodes) + (
                columns.take(offsets.take(nodes) + rows) > self.threshold.take(nodes)
            )
            last = self.left[: last + 1].max() + 1
        return nodes

    def split(
        self, nodes: np.ndarray, features: np.ndarray, splits: Splits
    ) -> tuple[Tree, np.ndarray]:
        """Split the leaf `nodes` on `features` where there is gain. Return the tree and the new leaves' statistics."""
        selected = np.flatnonzero(splits["gain"] > _MIN_SPLIT_GAIN)
        children = Tree.of_leaves(len(self.left), 2 * len(selected))
        tree = Tree(
            *(
                np.append(getattr(self, field.name), getattr(children, field.name))
                for field in fields(self)
            )
        )
        parents = nodes[selected]
        tree.feature[parents], tree.threshold[parents] = (
            features[selected],
            splits["cut"][selected],
        )
        tree.left[parents], tree.gain[parents] = (
            children.left[::2],
            splits["gain"][selected],
        )
        left_stats = splits["lower"][:, selected]
        parent_stats = splits["whole"][:, selected]
        return tree, np.stack([left_stats, parent_stats - left_stats], axis=-1).reshape(
            len(parent_stats), -1
        )

    def unbinned(self, edges: np.ndarray) -> Tree:
        """Return this tree with its thresholds converted from bin indices to raw feature values."""
        threshold = self.threshold.copy()
        is_internal = np.isfinite(self.threshold)
        threshold[is_internal] = edges[
            self.feature[is_internal], threshold[is_internal].astype(int)
        ]
        return replace(self, threshold=threshold)


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble with one or more outputs.

    Each output is its base score (`start`) plus the leaf values of its trees. Trees are assigned to
    outputs round-robin.
    """

    start: Sequence[float]
    trees: Sequence[Tree]

    def transform(self, df: DataFrame) -> DataFrame:
        """Score the `inputs` column and add a `raw_<i>` column for each output."""

        @arrow_udf("array<double>")
        def predict(inputs: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(as_matrix(inputs).T)
            scores = add_tree_scores(
                np.outer(self.start, np.ones(len(inputs))), self.trees, columns
            )
            return pa.FixedSizeListArray.from_arrays(
                scores.T.ravel(), len(scores)
            ).cast(pa.list_(pa.float64()))

        score_exprs = {
            f"raw_{output}": f"_raw[{output}]" for output in range(len(self.start))
        }
        return with_expressions(
            df.withColumn("_raw", predict("inputs")), score_exprs
        ).drop("_raw")

    def importances(self, width: int) -> np.ndarray:
        """Return the importance of each of the `width` features as its share of the total split gain."""
        gains = sum(np.bincount(tree.feature, tree.gain, width) for tree in self.trees)
        return gains / (gains.sum() or 1)

    def save(self, outputs: Outputs) -> None:
        arrays = {
            field.name: [getattr(tree, field.name) for tree in self.trees]
            for field in fields(Tree)
        }
        outputs.table(
            "trees",
            outputs.spark.createDataFrame(
                pa.table({"number": range(len(self.trees)), **arrays})
            ),
        )
        outputs.report("start", list(self.start))

    @classmethod
    def of_table(cls, start: Sequence[float], trees: pa.Table) -> Ensemble:
        """Build an ensemble from a table with one `TREE_SCHEMA` row per tree."""
        return cls(
            start,
            [
                Tree(*(np.array(row[field.name]) for field in fields(Tree)))
                for row in trees.to_pylist()
            ],
        )

    @classmethod
    def load(cls, outputs: Outputs) -> Ensemble:
        return cls.of_table(
            outputs.read_report("start"),
            outputs.read("trees").toArrow().sort_by("number"),
        )


def add_tree_scores(
    scores: np.ndarray, trees: Sequence[Tree], columns: np.ndarray
) -> np.ndarray:
    """Return `scores[output, row]` plus the predictions of `trees`, given in full rounds of one tree per output."""
    scores = scores.copy()
    for i, tree in enumerate(trees):
        scores[i % len(scores)] += tree.value[tree.leaves(columns)]
    return scores
