"""The ledger model: every derived table as a lazy DataFrame over the typed logs.

``LedgerModel`` wires the operators together once, so each table has exactly
one definition whether it is built in a full rebuild, a serving query or an
incremental refresh. Nothing is computed until a caller acts on a table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import rollups, state
from ledgerloom.sources.logs import LedgerLogs


class LedgerModel:
    """Derived tables over one set of typed logs.

    ``redeem_account`` chooses whose position a redeem changes: 'receiver'
    (the live rule) or 'sender' (the snapshot rule). ``include_unpriced``
    keeps deposit-only vault stubs.
    """

    def __init__(self, logs: LedgerLogs, redeem_account: str = "receiver", include_unpriced: bool = True):
        self.logs = logs
        self.redeem_account = redeem_account
        self.include_unpriced = include_unpriced

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, **kw) -> "LedgerModel":
        return cls(LedgerLogs.read(spark, data_dir), **kw)

    @cached_property
    def atom(self) -> DataFrame:
        return state.atom_state(self.logs.atoms)

    @cached_property
    def triple(self) -> DataFrame:
        return state.triple_state(self.logs.triples)

    @cached_property
    def position(self) -> DataFrame:
        return state.position(self.logs.deposits, self.logs.redeems, self.redeem_account)

    @cached_property
    def vault_price_state(self) -> DataFrame:
        return state.vault_price_state(self.logs.prices)

    @cached_property
    def vault(self) -> DataFrame:
        return state.vault(self.logs.prices, self.logs.deposits, self.position, self.include_unpriced)

    @cached_property
    def term(self) -> DataFrame:
        return rollups.term_registry(self.atom, self.triple, self.vault)

    @cached_property
    def term_rollup(self) -> DataFrame:
        return rollups.term_rollup(self.vault)

    @cached_property
    def triple_vault(self) -> DataFrame:
        return rollups.triple_vault(self.triple, self.vault)

    @cached_property
    def triple_term(self) -> DataFrame:
        return rollups.triple_term(self.triple_vault)

    @cached_property
    def predicate_object(self) -> DataFrame:
        return rollups.predicate_object(self.triple, self.triple_term)

    @cached_property
    def subject_predicate(self) -> DataFrame:
        return rollups.subject_predicate(self.triple, self.triple_term)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# The nine stored tables, in dependency order.
DERIVED_TABLES = (
    "position",
    "atom",
    "triple",
    "vault",
    "triple_vault",
    "term",
    "triple_term",
    "predicate_object",
    "subject_predicate",
)
