"""Load a fact table that references dimension versions by surrogate key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from dimhist.errors import InputError
from dimhist.functions.times import Time
from dimhist.operators.joins import KeyTable
from dimhist.operators.lookup import Lookup, look_up
from dimhist.operators.surrogate import VERSION_KEY, version_identity_columns
from dimhist.operators.upkeep import build_placeholder_versions
from dimhist.plans.upkeep import issue_version_keys
from dimhist.sources.scratch import materialize, scratch_scope
from dimhist.sources.table import Table
from dimhist.spec import Layout

IS_INFERRED = "is_inferred"
RESOLUTION = "resolution"


@dataclass(frozen=True)
class FactLoad:
    """A fact load and its output tables, listed in commit order.

    Attributes:
        key_map: The surrogate key of every version ever loaded. Assigned keys never change.
        numbered: The dimension's rows and placeholders, with ``VERSION_KEY`` and ``IS_INFERRED``.
        target: The facts, with ``VERSION_KEY`` and ``RESOLUTION``.
    """

    key_map: Table
    numbered: Table
    target: Table
    layout: Layout

    def run(
        self, dimension: DataFrame, facts: DataFrame, time_col: str, run_time: Time
    ) -> None:
        """Overwrite the surrogate-keyed dimension, then the fact table. The load is idempotent.

        A fact is MATCHED to the latest version valid at its ``time_col``, or INFERRED if its key is
        unknown and has a placeholder. Otherwise it is UNRESOLVED and its ``VERSION_KEY`` is null.
        """
        with scratch_scope(self.target.spark):
            placeholders = build_placeholder_versions(
                dimension, facts, self.layout, time_col, run_time
            )
            self._store_dimension(dimension, materialize(placeholders))
            self._store_facts(self._resolve(facts, time_col))

    def _store_dimension(self, dimension: DataFrame, placeholders: DataFrame) -> None:
        issue_version_keys(dimension, self.key_map, self.layout)
        issue_version_keys(
            placeholders, self.key_map, self.layout, order=self.layout.keys
        )
        df = dimension.withColumn(IS_INFERRED, lit(False))
        df = df.unionByName(placeholders.withColumn(IS_INFERRED, lit(True)))
        keys_df = self.key_map.read()
        join_keys = version_identity_columns(dimension, self.layout)
        self.numbered.create_from(
            KeyTable(keys_df, keys_df.count()).join_to(df, join_keys)
        )

    def _resolve(self, facts: DataFrame, time_col: str) -> DataFrame:
        dimension = self.numbered.read()
        is_inferred = col(IS_INFERRED)
        known_df = dimension.filter(~is_inferred).withColumnRenamed(
            VERSION_KEY, "__matched"
        )
        inferred_df = dimension.filter(is_inferred).withColumnRenamed(
            VERSION_KEY, "__inferred"
        )
        joined_df = look_up(
            facts,
            time_col,
            Lookup.of(known_df, self.layout, ["__matched"], "__matched_from"),
            Lookup.of_present(
                inferred_df, self.layout, ["__inferred"], "__inferred_from"
            ),
        )
        resolution = (
            when(isnotnull("__matched"), "MATCHED")
            .when(isnotnull("__inferred"), "INFERRED")
            .otherwise("UNRESOLVED")
        )
        version_key = coalesce("__matched", "__inferred").alias(VERSION_KEY)
        return joined_df.select(
            *facts.columns, version_key, resolution.alias(RESOLUTION)
        )

    def _store_facts(self, resolved_df: DataFrame) -> None:
        self.target.ensure(resolved_df.schema)
        draft = self.target.draft(self.target.snapshot().emptied(), resolved_df)
        foreign_keys = (
            self.target.read(draft.content).select(VERSION_KEY).dropna().distinct()
        )
        if orphan_count := foreign_keys.join(
            self.numbered.read(), VERSION_KEY, "anti"
        ).count():
            draft.discard()
            raise InputError(
                f"{self.numbered.name} lacks {orphan_count} versions that facts refer to"
            )
        draft.commit()
