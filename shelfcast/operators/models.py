"""Collections of tree models, and routing of series to the models that apply to them."""

import logging
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.kernels.forest import Forest
from shelfcast.operators.layout import disable_broadcast
from shelfcast.operators.tree_runs import unpack_runs
from shelfcast.sources.schemas import SEGMENT_KEY

log = logging.getLogger(__name__)

GLOBAL_MEMBER = 0
FIRST_MEMBER = 1
SECOND_MEMBER = 2

# Maximum number of tree nodes to broadcast: 225 MB, enough for one model of 3,000 trees with 1,024 leaves each.
MAX_BROADCAST_NODES = 6_250_000
# Maximum number of those nodes from segment models. Few tasks need each one, so shuffling is cheaper beyond this.
MAX_BROADCAST_SEGMENT_NODES = 1_000_000


@dataclass(frozen=True)
class ModelIndex:
    """Metadata for the global model and any segment models. A segment is a (store, category) pair.

    Attributes:
        models: One row per model, with the ``saved_models`` schema.
    """

    models: DataFrame

    @cached_property
    def global_model(self) -> Row:
        """The global model's ``model_id`` and ``features``. Raises ``ValueError`` unless exactly one exists."""
        rows = self.only(GLOBAL_MEMBER).models.select("model_id", "features").take(2)
        if len(rows) != 1:
            raise ValueError(
                "the global model is missing"
                if not rows
                else "there is more than one global model"
            )
        return rows[0]

    def only(self, *members: int) -> Self:
        """Return a copy filtered to the given ensemble member numbers."""
        return replace(
            self,
            models=self.models.filter(f"member IN ({', '.join(map(str, members))})"),
        )

    def route(self, series: DataFrame) -> DataFrame:
        """Add ``model_id``: the first model of the row's segment, falling back to the global model."""
        first_models_df = self.only(FIRST_MEMBER).models.select(
            *SEGMENT_KEY, "model_id"
        )
        model_id_expr = f"coalesce(model_id, {self.global_model.model_id}L) AS model_id"
        return series.join(first_models_df, SEGMENT_KEY, "left").selectExpr(
            *series.columns, model_id_expr
        )

    def route_local(self, series: DataFrame) -> DataFrame:
        """Add ``local_ids``: the IDs of the row's segment models in member order, or an empty array."""
        # Spark only splits a skewed join key if no aggregation shares the join's shuffle, so group by a separate key.
        segment_models_df = (
            self.models.filter(f"member != {GLOBAL_MEMBER}")
            .groupBy(F.struct(*SEGMENT_KEY).alias("segment"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(member, model_id))).model_id AS local_ids"
                )
            )
            .select("segment.*", "local_ids")
        )
        joined_df = series.join(segment_models_df, SEGMENT_KEY, "left")
        return joined_df.selectExpr(
            *series.columns, "coalesce(local_ids, array()) AS local_ids"
        )

    def route_all(self, series: DataFrame) -> DataFrame:
        """Add ``model_ids``: the global model ID followed by the IDs of the row's segment models."""
        model_ids_expr = (
            f"concat(array({self.global_model.model_id}L), local_ids) AS model_ids"
        )
        return self.route_local(series).selectExpr(*series.columns, model_ids_expr)


@dataclass(frozen=True)
class ModelSet(ModelIndex):
    """Model metadata together with the models' trees.

    Attributes:
        runs: The trees, packed by ``pack_runs``. Runs whose model is not in ``models`` are ignored.
    """

    runs: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """One row per tree node, with the ``model_nodes`` schema."""
        return unpack_runs(self.own_runs)

    @property
    def own_runs(self) -> DataFrame:
        """The runs filtered to the models in this set."""
        return self.runs.join(self.models, "model_id", "left_semi")

    def loaded(self) -> Self:
        """Prepare this set for scoring and return it. Raises ``ValueError`` if the global model is missing."""
        model_id = self.global_model.model_id
        log.info(
            "Global model %d; trees are %s",
            model_id,
            "broadcast" if self.shared_forest else "shuffled",
        )
        return self

    def union(self, other: "ModelSet") -> "ModelSet":
        """Combine the models and trees of both sets. Their model IDs must not overlap."""
        return ModelSet(
            self.models.unionByName(other.models),
            self.own_runs.unionByName(other.own_runs),
        )

    def renumbered(self, model_id: int) -> "ModelSet":
        """Return only the global model under a new ID, so it can be scored alongside another release's model."""
        is_global = F.col("model_id") == self.global_model.model_id
        new_id = F.lit(model_id).cast("bigint")
        return ModelSet(
            *(
                df.filter(is_global).withColumn("model_id", new_id)
                for df in (self.models, self.runs)
            )
        )

    @property
    def described_runs(self) -> DataFrame:
        """The runs joined to their model's ``base_score`` and ``features``. A model without trees gets one null run."""
        metadata_df = self.models.select("model_id", "base_score", "features")
        return metadata_df.join(disable_broadcast(self.own_runs), "model_id", "left")

    @property
    def sizes(self) -> DataFrame:
        """Each model's ``member`` number and ``node_count``, computed without reading the runs' array columns."""
        counts_df = self.runs.groupBy("model_id").agg(
            F.sum("node_count").alias("node_count")
        )
        return (
            self.models.select("model_id", "member")
            .join(counts_df, "model_id", "left")
            .fillna(1, "node_count")
        )

    @cached_property
    def shared_forest(self) -> Broadcast | None:
        """A cached broadcast of the models' ``Forest`` fields, or ``None`` if the models are too large to broadcast."""
        segment_nodes_expr = f"sum(if(member = {GLOBAL_MEMBER}, 0, node_count))"
        total_nodes, segment_nodes = self.sizes.selectExpr(
            "sum(node_count)", segment_nodes_expr
        ).first()
        if (
            not total_nodes
            or total_nodes > MAX_BROADCAST_NODES
            or segment_nodes > MAX_BROADCAST_SEGMENT_NODES
        ):
            return None
        return self.models.sparkSession.sparkContext.broadcast(
            tuple(Forest.from_runs(self.described_runs.toArrow()))
        )

    @cached_property
    def shared_global_forest(self) -> Broadcast | None:
        """The ``shared_forest`` for just the global model, which any series may need."""
        return self.only(GLOBAL_MEMBER).shared_forest
