"""The stored ledger: merged logs, totals over their events, and rollups over the totals.

A batch of deliveries changes only what its events touch:

* each log takes in the batch, one row per event, and tells which events are new or
  have a changed payload. A replay changes nothing, however often it comes;
* new events are added to the stored totals of their keys. No old event is read;
* an event with a changed payload can't be taken out of a total again, so the keys that
  it had and has are added up anew from the log;
* rollups are refreshed in the order in which they build on each other, for the terms
  that changed. A claim pair's totals change by what its triples changed.

The rows are those of a full rebuild, for any order, split or repetition of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.operators import rollups, state
from ledgerloom.plans.buckets import BUCKETS, BucketedTables, with_key
from ledgerloom.plans.ingest_jobs import create_log
from ledgerloom.plans.ledger import DERIVED_TABLES
from ledgerloom.sources import logs as G
from ledgerloom.sources.logs import EVENT_KEY, LedgerLogs, merge_deliveries
from ledgerloom.sources.tables import Tables

VALID = {
    "atom_created_events": ("atoms", G.valid_atoms),
    "triple_created_events": ("triples", G.valid_triples),
    "deposited_events": ("deposits", G.valid_deposits),
    "redeemed_events": ("redeems", G.valid_redeems),
    "share_price_changed_events": ("prices", G.valid_prices),
}
ARRIVAL = ("created_at", "first_seen_at", "deliveries")


def side_rows(triples: DataFrame) -> DataFrame:
    """Both terms on which a triple's money lies, with the triple."""
    return triples.select(F.explode(F.array("term_id", C.counter_term("term_id"))).alias("side_term"), "term_id").where("side_term is not null")


@dataclass(frozen=True)
class Totals:
    """A stored table of totals: what an event adds, and how totals of one key add up."""

    logs: tuple[str, ...]
    rows: Callable[[LedgerLogs], DataFrame]
    add_up: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]


TOTALS = {
    "positions": Totals(
        ("deposited_events", "redeemed_events"),
        lambda g: state.position_rows(state.money_events(g.deposits, g.redeems)),
        state.position_totals,
        ("term_id", "curve_id", "account_key"),
    ),
    "prices": Totals(("share_price_changed_events",), lambda g: state.vault_rows(g.prices), state.vault_totals, ("term_id", "curve_id")),
    "vaults": Totals(
        ("share_price_changed_events", "deposited_events"),
        lambda g: state.vault_rows(g.prices, g.deposits),
        state.vault_totals,
        ("term_id", "curve_id"),
    ),
    "atoms": Totals(("atom_created_events",), lambda g: state.atom_rows(g.atoms), state.creation_totals, ("term_id",)),
    "triples": Totals(("triple_created_events",), lambda g: state.triple_rows(g.triples), state.creation_totals, ("term_id",)),
    "sides": Totals(("triple_created_events",), lambda g: side_rows(g.triples), DataFrame.distinct, ("side_term", "term_id")),
}
# the totals that a table needs; a rollup needs all but the prices alone
NEEDS = {"position": ["positions"], "vault_price_state": ["prices"], "atom": ["atoms"], "triple": ["triples"]}
PAIRS = {
    "predicate_object": (["predicate_id", "object_id"], rollups.predicate_object),
    "subject_predicate": (["subject_id", "predicate_id"], rollups.subject_predicate),
}
PAIR_MEASURES = ("triple_count", "total_position_count", "total_market_cap")


def union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def together(write: Callable, tables: Iterable) -> list:
    """Call ``write`` for independent tables at the same time, since small ones leave most of a cluster idle."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(write, tables))


class LedgerState:
    """Derived ledger tables under ``root``, first built from the logs in ``base``, then kept current by batches."""

    def __init__(self, root: str, base: Tables, tables: tuple[str, ...] = DERIVED_TABLES, logs: tuple[str, ...] = (), buckets: int = BUCKETS):
        self.store = BucketedTables(base.spark, root)
        self.rolled_up = any(t not in NEEDS for t in tables)
        totals = [n for n in TOTALS if n != "prices"] if self.rolled_up else []
        self.totals = {n: TOTALS[n] for n in dict.fromkeys(totals + [n for t in tables for n in NEEDS.get(t, [])])}
        self.logs = tuple(dict.fromkeys([*(log for t in self.totals.values() for log in t.logs), *logs]))
        if self.store.batch is None:
            self._build(base, buckets)
        elif missing := {*self.logs, *self.totals} - set(self.store.tables):
            raise ValueError(f"{root} was set up without {', '.join(sorted(missing))}")

    def _build(self, base: Tables, buckets: int) -> None:
        store = self.store

        def create_totals(name: str) -> None:
            t = self.totals[name]
            store.create(name, t.add_up(t.rows(whole)), [t.key[0]], max(store.tables[log]["buckets"] for log in t.logs), list(t.key))

        together(lambda log: create_log(store, log, getattr(base, log), buckets), self.logs)
        whole = self._valid({log: store.read(log) for log in self.logs})
        together(create_totals, self.totals)
        if self.rolled_up:
            store.create("holders", state.vault_position_count(self._holdings(store.read("positions"))), ["term_id"], buckets, state.VAULT_KEY)
            triples, vaults = self.table("triple"), self.table("vault")
            store.create("term", rollups.term_registry(self.table("atom"), triples, vaults), ["id"], buckets)
            store.create("triple_vault", rollups.triple_vault(triples, vaults), ["term_id"], buckets)
            store.create("triple_term", rollups.triple_term(store.read("triple_vault")), ["term_id"], buckets)
            together(lambda name: store.create(name, PAIRS[name][1](triples, store.read("triple_term")), PAIRS[name][0], buckets), PAIRS)
        store.commit(-1)

    @staticmethod
    def _valid(events: dict[str, DataFrame]) -> LedgerLogs:
        """The valid events of the given logs, which have one row per event; None for the others."""
        return LedgerLogs(**{short: valid(events[log]) if log in events else None for log, (short, valid) in VALID.items()})

    @staticmethod
    def _holdings(positions: DataFrame) -> DataFrame:
        return positions.select("term_id", "curve_id", F.col("newest.total_shares").alias("shares"))

    def table(self, name: str, terms: DataFrame | None = None) -> DataFrame:
        """A derived table as of the last batch, or its rows for some terms (column term_id) where it has one row or more per term."""

        def rows(stored: str) -> DataFrame:
            return self.store.read(stored) if terms is None else self.store.rows_of(stored, terms, ["term_id"])

        if name == "position":
            return state.positions_of(rows("positions"))
        if name == "vault_price_state":
            return state.prices_of(rows("prices"))
        if name == "atom":
            return state.atoms_of(rows("atoms"))
        if name == "triple":
            return state.triples_of(rows("triples"))
        if name == "vault":
            return state.vaults_of(rows("vaults"), rows("holders"))
        return rows(name)

    def kept(self, rows: DataFrame) -> DataFrame:
        """A batch's small working table, stored so that later plans don't derive it again."""
        path = f"{self.store.root}/working/{uuid.uuid4().hex[:16]}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def apply(self, deliveries: dict[str, DataFrame], batch: int, rejected: DataFrame | None = None) -> None:
        """Take in a batch of deliveries, given by log, and keep the rows that were rejected.

        A batch that was taken in before is skipped.
        """
        if batch <= self.store.batch:
            return
        if rejected is not None:
            self.store.append("quarantine", rejected)
        before = self.store.snapshot()
        changes = dict(zip(self.logs, together(lambda log: self.kept(self._upsert(log, deliveries[log])), self.logs)))
        counted = [c.agg(F.lit(log).alias("log"), F.count("*").alias("n"), F.count("old").alias("corrected")) for log, c in changes.items()]
        counts = {r["log"]: r for r in union(counted).collect()}

        def side(name: str, condition: str) -> LedgerLogs:
            return self._valid({log: c.where(condition).select(*EVENT_KEY, f"{name}.*") for log, c in changes.items() if log in VALID})

        added, was, now = side("new", "old is null"), side("old", "old is not null"), side("new", "old is not null")
        changed = [name for name, t in self.totals.items() if any(counts[log]["n"] for log in t.logs)]

        def add(name: str) -> tuple[DataFrame, DataFrame]:
            """Update one table of totals; the keys that changed, and their totals."""
            t = self.totals[name]
            keys, redone = t.rows(added).select(*t.key), None
            if any(counts[log]["corrected"] for log in t.logs):
                redone = self.kept(union([t.rows(was), t.rows(now)]).select(*t.key).distinct())
                keys = keys.unionByName(redone)
            keys = self.kept(keys.distinct())
            return keys, self._add(name, t, t.rows(added), keys, redone)

        touched = dict(zip(changed, together(add, changed)))
        if self.rolled_up and changed:
            if "positions" in touched:
                self._count_holders(before, *touched["positions"])
            terms = union(keys.select(F.col(self.totals[name].key[0]).alias("term_id")) for name, (keys, _) in touched.items())
            self._roll_up(before, self.kept(terms.distinct()))
        self.store.commit(batch)

    def _upsert(self, log: str, rows: DataFrame) -> DataFrame:
        """Merge deliveries into a log. Returns the events that it changed, with their ``old`` (null for new events) and ``new`` payload."""
        keys = self.kept(rows.select(*EVENT_KEY).distinct())
        stored = self.kept(self.store.rows_of(log, keys, EVENT_KEY))
        merged = self.kept(merge_deliveries(stored, rows.select(*[c for c in stored.columns if c not in ARRIVAL[1:]])))
        self.store.replace(log, merged, stored)
        payload = F.struct(*[c for c in stored.columns if c not in (*EVENT_KEY, *ARRIVAL)])
        old, new = stored.select(*EVENT_KEY, payload.alias("old")), merged.select(*EVENT_KEY, payload.alias("new"))
        return new.join(old, EVENT_KEY, "left").where(~F.col("old").eqNullSafe(F.col("new")))

    def _add(self, name: str, t: Totals, rows: DataFrame, keys: DataFrame, redone: DataFrame | None) -> DataFrame:
        """Add event rows to the stored totals of their keys; totals of the keys in ``redone`` come from the whole log instead.

        Returns the new totals of the keys.
        """
        key = list(t.key)
        merged = self.store.rows_of(name, keys, key).unionByName(rows)
        if redone is not None:
            whole = self._valid({log: self.store.read(log) for log in t.logs})
            merged = with_key(merged, redone, key, "left_anti").unionByName(with_key(t.rows(whole), redone, key))
        return self.store.replace(name, t.add_up(merged), keys)

    def _count_holders(self, before: BucketedTables, keys: DataFrame, positions: DataFrame) -> None:
        """Change each vault's number of holders by those who came and went among the changed positions, given with their keys."""
        replaced = before.rows_of("positions", keys, list(self.totals["positions"].key))
        old, new = (state.vault_position_count(self._holdings(rows)) for rows in (replaced, positions))
        change = new.unionByName(old.withColumn("position_count", -F.col("position_count")))
        change = change.groupBy(*state.VAULT_KEY).agg(F.sum("position_count").alias("position_count")).where("position_count <> 0")
        self._add_to("holders", state.VAULT_KEY, self.kept(change), ["position_count"])

    def _add_to(self, name: str, key: list[str], change: DataFrame, measures: Iterable[str], condition: str = "true") -> None:
        """Add changes to the measures of the stored rows with their keys; rows that then fail the condition go."""
        rows = self.store.rows_of(name, change, key).unionByName(change)
        self.store.replace(name, rows.groupBy(*key).agg(*[F.sum(m).alias(m) for m in measures]).where(condition), change)

    def _roll_up(self, before: BucketedTables, terms: DataFrame) -> None:
        """Refresh the rollups that the changed terms are part of, each from the tables just refreshed."""
        sides = terms.withColumnRenamed("term_id", "side_term")
        now = self.kept(self.store.rows_of("sides", sides, ["side_term"]))
        claimed = now.select(F.col("side_term").alias("term_id"), F.col("side_term").alias("counter_term_id"))
        registry = rollups.term_registry(self.table("atom", terms), claimed, self.table("vault", terms))
        self.store.replace("term", registry, terms.withColumnRenamed("term_id", "id"))

        affected = self.kept(union([before.rows_of("sides", sides, ["side_term"]), now]).select("term_id").distinct())
        triples = self.kept(self.table("triple", affected))
        money = triples.select(F.explode(F.array("term_id", "counter_term_id")).alias("term_id")).where("term_id is not null").distinct()
        triple_vaults = self.store.replace("triple_vault", rollups.triple_vault(triples, self.table("vault", self.kept(money))), affected)
        triple_terms = self.store.replace("triple_term", rollups.triple_term(triple_vaults), affected)

        old = state.triples_of(before.rows_of("triples", affected, ["term_id"])), before.rows_of("triple_term", affected, ["term_id"])

        def change_pairs(name: str) -> None:
            pair, rollup = PAIRS[name]
            gone = rollup(*old).select(*pair, *[(-F.col(m)).alias(m) for m in PAIR_MEASURES])
            change = self.kept(rollup(triples, triple_terms).unionByName(gone))
            self._add_to(name, pair, change, PAIR_MEASURES, "triple_count > 0")

        together(change_pairs, PAIRS)
