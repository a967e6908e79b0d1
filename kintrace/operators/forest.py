"""Roots, depths and subtree sizes in a table of parent pointers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from kintrace.operators.joins import skew_join
from kintrace.operators.shape import union_by_name
from kintrace.storage.workspace import materialize


class Forest:
    """A hierarchy of `node` and `parent` columns, resolved by pointer jumping. Parents may be missing or form cycles.

    Each step doubles the distance covered by the unresolved nodes, so a chain of a million takes twenty steps. An
    acyclic chain has a node at every distance from its end, so if a step resolves no nodes, all remaining nodes
    are in a cycle or lead into one.
    """

    def __init__(
        self, nodes: DataFrame, scope: Sequence[str] = (), flag: str | None = None
    ):
        """`scope` names the columns within which ids are unique, and `flag` a boolean column descendants inherit."""
        self._scope = list(scope)
        self._steps = [materialize(self._first_step(nodes, flag))]
        while self._made_progress(self._steps[-1]):
            self._steps.append(materialize(self._next_step()))

    def ancestry(self) -> DataFrame:
        """Return each node that has a parent, with a `status` of 'rooted', 'orphaned' or 'cyclic'.

        Rooted nodes also have their `root`, their `depth`, and whether any ancestor is `flagged`.
        """
        is_rooted = col("status") == "rooted"
        return self._latest_states().select(
            *self._scope,
            "node",
            coalesce("status", lit("cyclic")).alias("status"),
            when(is_rooted, col("ancestor")).alias("root"),
            when(is_rooted, col("depth")).cast("int").alias("depth"),
            when(is_rooted, col("flagged")).alias("flagged"),
        )

    def descendants(self) -> DataFrame:
        """Return the number of `descendants` of each `node` that has any. Assumes there are no cycles.

        Counts propagate up along the recorded pointer jumps, so the transitive closure is never built.
        """
        node_key = ["node", *self._scope]
        ancestor_key = [col("ancestor").alias("node"), *self._scope]
        root_counts = (
            self._latest_states()
            .where(col("status") == "rooted")
            .groupBy(*ancestor_key)
            .agg(count("*").alias("descendants"))
        )
        counts = root_counts.limit(0)
        for step in self._steps[:-1]:
            propagated = (
                self._climbing(step)
                .join(counts, node_key, "left")
                .select(
                    *ancestor_key,
                    (coalesce("descendants", lit(0)) + 1).alias("descendants"),
                )
            )
            counts = materialize(
                counts.unionByName(propagated)
                .groupBy(node_key)
                .agg(F.sum("descendants").alias("descendants"))
            )
        return counts.unionByName(root_counts)

    def _first_step(self, nodes: DataFrame, flag: str | None) -> DataFrame:
        children = nodes.where(col("parent").isNotNull()).select(
            *self._scope, "node", col("parent").alias("ancestor")
        )
        parents = nodes.select(
            *self._scope,
            col("node").alias("ancestor"),
            col("parent").isNull().alias("is_root"),
            (col(flag) if flag else lit(False)).alias("flagged"),
        )
        status = when(col("is_root").isNull(), "orphaned").when(
            col("is_root"), "rooted"
        )
        return skew_join(children, parents, ["ancestor", *self._scope], "left").select(
            *self._scope,
            "node",
            "ancestor",
            lit(1).cast("long").alias("depth"),
            "flagged",
            status.alias("status"),
        )

    def _next_step(self) -> DataFrame:
        ancestor_states = self._latest_states().select(
            *self._scope,
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "flagged", "status").alias("above"),
        )
        return skew_join(
            self._climbing(self._steps[-1]), ancestor_states, ["ancestor", *self._scope]
        ).select(
            *self._scope,
            "node",
            "above.ancestor",
            (col("depth") + col("above.depth")).alias("depth"),
            (col("flagged") | col("above.flagged")).alias("flagged"),
            "above.status",
        )

    def _latest_states(self) -> DataFrame:
        resolved = [step.where(col("status").isNotNull()) for step in self._steps[:-1]]
        return union_by_name([*resolved, self._steps[-1]])

    @staticmethod
    def _climbing(step: DataFrame) -> DataFrame:
        return step.where(col("status").isNull())

    @staticmethod
    def _made_progress(step: DataFrame) -> bool:
        """Return whether the step resolved some, but not all, of its nodes."""
        num_resolved, total = step.agg(count("status"), count("*")).first()
        return 0 < num_resolved < total
