"""Plain-Python versions of the ledger rules, written from their definitions, for cross-checks."""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd

from ledgerloom.functions.keccak import checksum_hex40, counter_term_hex

AMOUNT = re.compile(r"[0-9]{1,38}")
ACCOUNT = re.compile(r"(0[xX])?[0-9a-fA-F]{40}")
W = 10**18
LABELS = {0: "Atom", 1: "Triple", 2: "CounterTriple"}


def latest(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("created_at", kind="stable").groupby(["transaction_hash", "log_index"], sort=False).tail(1)


def term(t: str) -> str:
    return t if t.startswith(("0x", "0X")) else "0x" + t


def amounts_ok(row, cols) -> bool:
    return all(isinstance(row[c], str) and AMOUNT.fullmatch(row[c]) for c in cols)


def acc(a):
    return a[-40:].lower() if isinstance(a, str) and ACCOUNT.fullmatch(a) else None


def ts(v):
    return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)


def positions(dep: pd.DataFrame, red: pd.DataFrame, redeem_account: str = "receiver") -> dict:
    events = []
    for kind, df, amt, cols in (
        (0, latest(dep), "assets_after_fees", ["assets", "assets_after_fees", "shares", "total_shares"]),
        (1, latest(red), "assets", ["assets", "fees", "shares", "total_shares"]),
    ):
        for _, r in df.iterrows():
            if not amounts_ok(r, cols) or acc(r.sender) is None or acc(r.receiver) is None:
                continue
            who = r.receiver if kind == 0 or redeem_account == "receiver" else r.sender
            events.append((acc(who), term(r.term_id), r.curve_id, kind, int(r.block_number), int(r.log_index), int(r.total_shares), int(r[amt]), ts(r.block_timestamp)))
    out = {}
    groups = defaultdict(list)
    for e in events:
        groups[e[:3]].append(e)
    keys = sorted(groups)
    names = dict(zip([k[0] for k in keys], checksum_hex40([k[0] for k in keys])))
    for k, evs in groups.items():
        win = max(evs, key=lambda e: (e[4], e[5], e[3]))
        deps = [e for e in evs if e[3] == 0]
        reds = [e for e in evs if e[3] == 1]
        ld = max(deps, key=lambda e: (e[4], e[5])) if deps else None
        lr = max(reds, key=lambda e: (e[4], e[5])) if reds else None
        first = min(deps, key=lambda e: (e[4], e[5])) if deps else None
        out[(names[k[0]], k[1], k[2])] = dict(
            shares=win[6],
            total_deposit_assets_after_total_fees=sum(e[7] for e in deps),
            total_redeem_assets_for_receiver=sum(e[7] for e in reds),
            last_shares_event_block=win[4],
            last_shares_event_log_index=win[5],
            last_deposit_block=ld[4] if ld else None,
            last_deposit_log_index=ld[5] if ld else None,
            last_redeem_block=lr[4] if lr else None,
            last_redeem_log_index=lr[5] if lr else None,
            created_at=first[8] if first else None,
            updated_at=win[8],
        )
    return out


def vaults(dep: pd.DataFrame, red: pd.DataFrame, prices: pd.DataFrame, redeem_account: str = "receiver", stubs: bool = True) -> dict:
    pos = positions(dep, red, redeem_account)
    counts = defaultdict(int)
    seen = set()
    for (a, t, c), p in pos.items():
        seen.add((t, c))
        counts[(t, c)] += p["shares"] > 0
    out = {}
    pv = defaultdict(list)
    for _, r in latest(prices).iterrows():
        if amounts_ok(r, ["share_price", "total_assets", "total_shares"]):
            pv[(term(r.term_id), r.curve_id)].append(r)
    for k, rows in pv.items():
        w = max(rows, key=lambda r: (r.block_number, r.log_index))
        sh, pr = int(w.total_shares), int(w.share_price)
        out[k] = dict(total_shares=sh, current_share_price=pr, total_assets=int(w.total_assets),
                      market_cap=(sh * pr + W // 2) // W, position_count=counts.get(k, 0),
                      vault_type=LABELS.get(int(w.vault_type)), last_price_event_block=int(w.block_number),
                      last_price_event_log_index=int(w.log_index),
                      created_at=min((ts(r.block_timestamp) for r in rows if ts(r.block_timestamp)), default=None),
                      updated_at=ts(w.block_timestamp))
    dv = defaultdict(list)
    for _, r in latest(dep).iterrows():
        if amounts_ok(r, ["assets", "assets_after_fees", "shares", "total_shares"]) and acc(r.sender) and acc(r.receiver):
            dv[(term(r.term_id), r.curve_id)].append(r)
    for k, rows in dv.items():
        if k in out or not stubs:
            continue
        f = min(rows, key=lambda r: (r.block_number, r.log_index))
        out[k] = dict(total_shares=0, current_share_price=0, total_assets=0, market_cap=0, position_count=counts.get(k, 0),
                      vault_type=LABELS.get(int(f.vault_type)), last_price_event_block=None, last_price_event_log_index=None,
                      created_at=ts(f.block_timestamp), updated_at=ts(f.block_timestamp))
    return out


def triples(raw: pd.DataFrame) -> dict:
    best = {}
    for _, r in latest(raw).iterrows():
        if acc(r.creator) is None:
            continue
        t = term(r.term_id)
        if t not in best or (r.block_number, r.log_index) > (best[t].block_number, best[t].log_index):
            best[t] = r
    out = {}
    for t, r in best.items():
        digits = t[2:]
        ok = re.fullmatch(r"(?:[0-9a-fA-F]{2})*", digits) is not None
        counter = counter_term_hex([bytes.fromhex(digits)])[0] if ok else None
        out[t] = dict(counter=counter, s=term(r.subject_id), p=term(r.predicate_id), o=term(r.object_id), block=int(r.block_number))
    return out


def triple_vaults(tr: dict, vs: dict) -> dict:
    out = {}
    for t, r in tr.items():
        for (vt, c), v in vs.items():
            side = (vt == t and v["vault_type"] == "Triple") or (r["counter"] is not None and vt == r["counter"] and v["vault_type"] == "CounterTriple")
            if not side:
                continue
            key = (t, r["counter"], c)
            agg = out.setdefault(key, dict(total_shares=0, total_assets=0, position_count=0, market_cap=0, block_number=r["block"]))
            for m in ("total_shares", "total_assets", "position_count", "market_cap"):
                agg[m] += v[m]
            if v["last_price_event_block"] is not None:
                agg["block_number"] = max(agg["block_number"], v["last_price_event_block"])
    return out


def predicate_objects(tr: dict, tv: dict) -> dict:
    tt = defaultdict(lambda: [0, 0])
    for (t, _, _), v in tv.items():
        tt[t][0] += v["position_count"]
        tt[t][1] += v["market_cap"]
    out = {}
    for t, r in tr.items():
        a = out.setdefault((r["p"], r["o"]), dict(triple_count=0, total_position_count=0, total_market_cap=0))
        a["triple_count"] += 1
        a["total_position_count"] += tt[t][0] if t in tt else 0
        a["total_market_cap"] += tt[t][1] if t in tt else 0
    return out


def atoms(raw: pd.DataFrame) -> set:
    return {term(r.term_id) for _, r in latest(raw).iterrows() if acc(r.creator) is not None}


def term_registry(atom_ids: set, tr: dict, vs: dict) -> dict:
    out = {}
    for (t, _), v in vs.items():
        a = out.setdefault(t, dict(type="Unknown", total_assets=0, total_market_cap=0))
        a["total_assets"] += v["total_assets"]
        a["total_market_cap"] += v["market_cap"]
    for t, r in tr.items():
        for side in (t, r["counter"]):
            if side is not None:
                out.setdefault(side, dict(type="Unknown", total_assets=0, total_market_cap=0))["type"] = "Triple"
    for t in atom_ids:
        out.setdefault(t, dict(type="Unknown", total_assets=0, total_market_cap=0))["type"] = "Atom"
    for t, a in out.items():
        a["atom_id"] = t if a["type"] == "Atom" else None
        a["triple_id"] = t if a["type"] == "Triple" else None
    return out


def holdings(pos: dict, vs: dict) -> dict:
    out = {}
    for (a, t, c), p in pos.items():
        if p["shares"] <= 0:
            continue
        price = vs.get((t, c), {}).get("current_share_price", 0)
        h = out.setdefault(a, dict(active_positions=0, value=0))
        h["active_positions"] += 1
        h["value"] += (p["shares"] * price + W // 2) // W
    return out


def both_sides(tr: dict, vs: dict) -> dict:
    out = {}
    for t, r in tr.items():
        if r["counter"] is None:
            continue
        for (vt, c), v in vs.items():
            if vt != t or (r["counter"], c) not in vs:
                continue
            w = vs[(r["counter"], c)]
            out[(t, r["counter"], c)] = {m: v[m] + w[m] for m in ("total_shares", "total_assets", "position_count", "market_cap")}
    return out


def diff(live: dict, snap: dict, compared: list[tuple[str, str]]) -> dict:
    out = {}
    for k in set(live) | set(snap):
        a, b = live.get(k), snap.get(k)
        if a is None:
            kind = "MISSING_IN_PUBLIC"
        elif b is None:
            kind = "MISSING_IN_SNAPSHOT"
        elif any(a[c] != b[c] for c, _ in compared):
            kind = "VALUE_MISMATCH"
        else:
            continue
        row = {"diff_type": kind}
        for c, stem in compared:
            row[f"public_{stem}"] = a[c] if a else None
            row[f"snapshot_{stem}"] = b[c] if b else None
        out[k] = row
    return out
