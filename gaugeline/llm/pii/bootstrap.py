"""Learning which identifiers are personal data from the words around those that are known to be.

Patterns and instances form a bipartite graph, with an edge wherever an instance fills a pattern. Known instances
score the patterns, trusted patterns score the unknown instances, and those that are accepted score the patterns
in the next turn. This goes on until a turn accepts nothing, as in Snowball (Agichtein and Gravano, 2000).

Only distinct instances count, so copying a document a million times teaches nothing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.skew import HeavyKeys
from gaugeline.workspace import ScratchSpace, reduce_partitions, materialize


@dataclass(frozen=True)
class Bootstrap:
    """PII bootstrapping with configurable thresholds for trusting patterns and accepting instances.

    A pattern's precision for a kind is the mean confidence of its instances in that kind, with unknown instances
    counted as 0. A pattern is trusted if its precision is at least `min_precision` and at least `margin` standard
    errors above `chance_precision`, the baseline for uninformative words. An instance is accepted if at least
    `min_trusted_share` of its patterns are trusted, which filters out dates and version numbers that appear in many
    contexts. It inherits its kind and confidence from its highest-precision trusted pattern.
    """

    min_precision: float = 0.5
    chance_precision: float = 0.25
    margin: float = 3.0
    min_trusted_share: float = 0.1

    def run(self, mentions: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return each mentioned seed or learned `instance` with its `kind`, `confidence`, `turn` and `mentions` count.

        `turn` is the iteration that accepted the instance. `seeds` are (`instance`, `kind`) rows, accepted in
        iteration 0 with confidence 1. A seed with multiple kinds takes the first by name.
        """
        occurrences = mentions.select(
            "instance", F.explode("patterns").alias("pattern")
        )
        estimated_rows = mentions.selectExpr(
            "zeroifnull(sum(1 + size(patterns)))"
        ).first()[0]
        with ScratchSpace() as scratch:
            edges = scratch.materialize(
                reduce_partitions(occurrences.distinct(), estimated_rows)
            )
            patterns = scratch.materialize(
                reduce_partitions(self._patterns(edges), estimated_rows)
            )
            instances = scratch.materialize(
                reduce_partitions(
                    _aggregate_instances(mentions, edges, seeds), estimated_rows
                )
            )
            heavy_patterns = HeavyKeys.of(patterns, "pattern", "instances")
            heavy_instances = HeavyKeys.of(instances, "instance", "patterns")

            known = instances.filter("kind IS NOT NULL").selectExpr(
                "instance", "kind", "1D AS confidence", "0 AS turn", "mentions"
            )
            iteration = 0
            while True:
                iteration += 1
                trusted_patterns = self._trusted(
                    heavy_instances.join(edges, known, ["instance"]), patterns
                )
                trusted_edges = heavy_patterns.join(
                    edges, trusted_patterns, ["pattern"]
                )
                unknown = instances.drop("kind").join(known, "instance", "anti")
                accepted = scratch.materialize(
                    reduce_partitions(
                        self._accepted(trusted_edges, unknown, iteration),
                        estimated_rows,
                    )
                )
                if not accepted.count():
                    return materialize(known, "identifiers")
                known = known.unionByName(accepted)

    def _patterns(self, edges: DataFrame) -> DataFrame:
        """Count `instances` per pattern, dropping patterns too rare to be trusted even at perfect precision."""
        pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
        return pattern_counts.filter(self._is_convincing(F.lit(1.0)))

    def _trusted(self, known_edges: DataFrame, patterns: DataFrame) -> DataFrame:
        """Return each trusted pattern with its highest precision and the corresponding kind in `best`."""
        support = known_edges.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support")
        )
        # Round so that summation order does not affect tie-breaking.
        scored = support.join(patterns, "pattern").withColumn(
            "precision", F.expr("round(support / instances, 9)")
        )
        trusted = scored.filter(self._is_convincing(F.col("precision")))
        return trusted.groupBy("pattern").agg(
            F.max(F.struct("precision", "kind")).alias("best")
        )

    def _is_convincing(self, precision: Column) -> Column:
        std_error = F.sqrt(
            self.chance_precision * (1 - self.chance_precision) / F.col("instances")
        )
        return (precision >= self.min_precision) & (
            precision >= self.chance_precision + self.margin * std_error
        )

    def _accepted(
        self, trusted_edges: DataFrame, unknown: DataFrame, iteration: int
    ) -> DataFrame:
        instance_scores = trusted_edges.groupBy("instance").agg(
            F.max("best").alias("best"), F.count("*").alias("trusted")
        )
        return (
            instance_scores.join(unknown, "instance")
            .filter(F.col("trusted") >= self.min_trusted_share * F.col("patterns"))
            .selectExpr(
                "instance",
                "best.kind",
                "best.precision AS confidence",
                f"{iteration} AS turn",
                "mentions",
            )
        )


def _aggregate_instances(
    mentions: DataFrame, edges: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Count `mentions` and `patterns` for each mentioned instance, and attach its `kind` if it is a seed."""
    combined = (
        mentions.selectExpr("instance", "1 AS mention")
        .unionByName(
            edges.selectExpr("instance", "1 AS edge"), allowMissingColumns=True
        )
        .unionByName(seeds.select("instance", "kind"), allowMissingColumns=True)
    )
    agg_exprs = (
        F.count("mention").alias("mentions"),
        F.count("edge").alias("patterns"),
        F.min("kind").alias("kind"),
    )
    return combined.groupBy("instance").agg(*agg_exprs).filter("mentions > 0")
