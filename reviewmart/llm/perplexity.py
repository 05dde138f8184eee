"""Text probabilities from a hierarchical Pitman-Yor bigram model.

Every word that others follow has a restaurant: its customers are the words
that follow it, and a table serves one of them. All these restaurants share
one parent, whose customers are their tables and which decides what a new
table serves. Seats are sampled by Gibbs steps (a customer leaves its table
and is seated anew), and the predictive probability is the average over the
samples kept.

Counts are gathered over all training documents. Each task samples whole
restaurants. The counts of very busy ones are gathered in parts, by the
words they serve, and then seated together as one restaurant. Restaurants are
told apart by 32 bits of their word's hash.

Words are runs without ASCII white space, with A-Z lower-cased; each text
ends with an end token, which is also the context of the first word. Unknown
words are one class. Null and empty texts consist of the end token.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.blocks import bucket_cuts, deal, pack, unpack
from reviewmart.llm.text import raw, word_hashes

#: Customers whose counts are gathered in one place, about; busier restaurants are gathered in parts.
PART_CUSTOMERS = 1_000_000
STRENGTH = 1.0
#: Share of the parent's new tables that serve unknown words.
UNKNOWN = 0.9
BURN_IN, SAMPLES = 15, 15
_SIZE = 64
_EXACT = 4096  # log-probabilities travel as multiples of 1/4096
_ASK = "bucket int, block int, keys binary, counts binary, more binary, parts binary, wholes binary"
_PART = "whole long, bucket int, part long, counts binary, parent binary, one long, two long"
_SEATED = "bucket int, part long, tables binary, total double, customers long, discount double"
_ANSWER = "block int, level int, bucket int, counts binary, more binary, totals array<double>"


def alone_table(discount: float) -> np.ndarray:
    """P(a given customer sits alone) for a dish with c customers at t tables, for c up to ``_SIZE``.

    From the weights of all seatings, S(c, t) = S(c-1, t-1) + (c - 1 - discount*t) S(c-1, t).
    """
    ways, alone = np.zeros(_SIZE + 1), np.zeros((_SIZE + 1, _SIZE + 1))
    ways[1], alone[1, 1] = 1.0, 1.0
    for c in range(2, _SIZE + 1):
        opened = np.concatenate([[0.0], ways[:-1]])
        every = opened + np.maximum(c - 1 - discount * np.arange(_SIZE + 1), 0) * ways
        alone[c] = np.divide(opened, every, out=np.zeros_like(every), where=every > 0)
        ways = every / every.max()
    return alone


def alone_share(discount: float) -> tuple[np.ndarray, np.ndarray]:
    """For dishes of very many customers: P(a given customer sits alone) at values of (tables - 1) / (customers - 1).

    Both follow from the saddle point of the generating function of all seatings' weights.
    """
    alone = np.concatenate([np.logspace(-9, -1, 800), np.linspace(0.1, 0.9999, 800)[1:]])
    z = alone ** (1 / (1 - discount))
    return np.concatenate([[0], (1 - z**discount) * alone / (discount * (1 - z)), [1]]), np.concatenate([[0], alone, [1]])


def sample_tables(
    restaurant: np.ndarray, customers: np.ndarray, parent: np.ndarray, discount: float, draw: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Mean number of tables of each dish, and of each restaurant, over the Gibbs samples.

    ``restaurant`` numbers the restaurants from 0; ``parent`` is the parent's
    probability of the dish. A dish with one customer has one table. Customers
    are seated in turn at first, those of a dish with very many in growing
    groups. Then in every sweep one customer of each dish is seated anew, or
    half of them where they are very many.
    """
    tables = (customers > 0).astype(np.int64)
    size = int(restaurant.max()) + 1 if len(restaurant) else 0
    total = np.bincount(restaurant, tables, size).astype(np.int64)
    busy = np.flatnonzero(customers > 1)
    where, c, p, t = restaurant[busy], customers[busy], parent[busy], tables[busy]
    alone, mean, mean_total = alone_table(discount), np.zeros(len(busy)), np.zeros(size)
    for seated in range(1, min(_SIZE, int(c.max(initial=1)))):
        some = np.flatnonzero(c > seated)
        new = (STRENGTH + discount * total[where[some]]) * p[some]
        opened = draw.random(len(some)) * (new + seated - discount * t[some]) < new
        t[some] += opened
        total += np.bincount(where[some], opened, size).astype(np.int64)
    few, many = np.flatnonzero(c <= _SIZE), np.flatnonzero(c > _SIZE)
    seated, some = _SIZE, many
    while len(some):
        group = np.minimum(seated // 8, c[some] - seated)
        new = (STRENGTH + discount * total[where[some]]) * p[some]
        opened = draw.binomial(group, new / (new + seated - discount * t[some]))
        t[some] += opened
        total += np.bincount(where[some], opened, size).astype(np.int64)
        seated += seated // 8
        some = some[c[some] > seated]
    shares, half = alone_share(discount), c[many] // 2
    single = np.bincount(restaurant, customers == 1, size)
    for sweep in range(BURN_IN + SAMPLES):
        # Given this gamma variable in place of the number of tables, the dishes of a restaurant are independent.
        new = discount * draw.gamma(STRENGTH / discount + total)[where] * p
        t[few] -= draw.random(len(few)) < alone[c[few], t[few]]
        t[few] += draw.random(len(few)) * (new[few] + c[few] - 1 - discount * t[few]) < new[few]
        others, now = t[many] - 1, c[many]
        leave = half * np.interp(others / (now - 1), *shares) / np.maximum(others, 1)
        opened = draw.binomial(half, new[many] / (new[many] + now - 1 - discount * t[many]))
        t[many] = np.minimum(now, t[many] + opened - draw.binomial(others, np.minimum(leave, 1)))
        total = (np.bincount(where, t, size) + single).astype(np.int64)
        if sweep >= BURN_IN:
            mean += t / SAMPLES
            mean_total += total / SAMPLES
    result = tables.astype(float)
    result[busy] = mean
    return result, mean_total


def discount_of(one: float, two: float) -> float:
    """Discount that fits the numbers of dishes with one and with two customers."""
    return min(0.95, max(0.1, one / (one + 2 * two))) if one else 0.5


class _Block:
    """Tokens of the documents of a block; distinct words and, for each token, its word's number."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        split = [t.lower().split() + [b""] for t in raw(table["text"])]
        self.sizes = np.fromiter(map(len, split), np.int64, len(split))
        self.keys, self.word = np.unique(word_hashes([*chain.from_iterable(split)]), return_inverse=True)
        self.train = np.repeat(table["train"].to_numpy(zero_copy_only=False).astype(bool), self.sizes)
        end = np.searchsorted(self.keys, word_hashes([b""]))
        self.context = np.concatenate([end, self.word[:-1]])
        self.counts = np.bincount(self.word[self.train], minlength=len(self.keys)).astype(np.uint32)

    def hear(self, answers: pa.Table, buckets: int) -> None:
        """Take in the counts of the whole corpus."""
        cuts = bucket_cuts(self.keys, buckets)
        self.known, self.served = np.zeros(len(self.keys), np.int64), np.zeros(len(self.keys))
        totals = np.zeros(5)
        for row in answers.select(["level", "bucket", "counts", "more", "totals"]).to_pylist():
            if row["level"] == 0:
                part = slice(cuts[row["bucket"]], cuts[row["bucket"] + 1])
                self.known[part], self.served[part] = unpack(row["counts"], np.uint32), unpack(row["more"], np.uint32)
                totals += row["totals"]
        self.tokens, self.types, customers, one, two = totals
        discount = discount_of(one, two)
        new = (STRENGTH + discount * self.types) / (STRENGTH + customers)
        base = np.where(self.known > 0, (1 - UNKNOWN) / max(1, self.types), UNKNOWN)
        # The parent serves each word at one table: a second one would need a draw from all words.
        self.parent = np.maximum(self.served - discount * (self.served > 0), 0) / (STRENGTH + customers) + new * base

    def pairs(self, part_customers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct (restaurant, word) keys with training counts and a token that has each; each token's pair."""
        parts = self.known // part_customers + 1
        part = self.keys[self.word] % parts[self.context].astype(np.uint64)
        mixed = (self.keys[self.context] + part * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
        keys = (mixed & np.uint64(0xFFFFFFFF00000000)) | (self.keys[self.word] >> np.uint64(32))
        keys, first, pair = np.unique(keys, return_index=True, return_inverse=True)
        return keys, np.bincount(pair[self.train], minlength=len(keys)).astype(np.uint32), first, pair


def _rows(buckets: int, number: int, keys: np.ndarray, counts: np.ndarray, more: np.ndarray, wholes: np.ndarray | None = None) -> pa.Table:
    """A row for each bucket, also where the block has no key of it.

    ``wholes`` has the restaurant of each key that belongs to a part of one, and 0 for others.
    """
    cuts = bucket_cuts(keys, buckets)
    runs = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    split = np.flatnonzero(wholes) if wholes is not None else np.empty(0, np.int64)
    part = keys[split] >> np.uint64(32)
    split = split[np.concatenate([[True], part[1:] != part[:-1]])] if len(split) else split
    ends = np.searchsorted(split, cuts)
    split = [split[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table({
        "bucket": pa.array(range(buckets), pa.int32()), "block": pa.array([number] * buckets, pa.int32()),
        **{name: pa.array([pack(x[p]) for p in runs], pa.binary()) for name, x in (("keys", keys), ("counts", counts), ("more", more))},
        "parts": pa.array([pack(keys[x] >> np.uint64(32)) for x in split], pa.binary()),
        "wholes": pa.array([pack(wholes[x]) if len(x) else b"" for x in split], pa.binary())})


def _ask_words(buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        block = _Block(table)
        pairs = np.unique((block.context * len(block.keys) + block.word)[block.train])
        tables = np.bincount(pairs % len(block.keys), minlength=len(block.keys)).astype(np.uint32)
        return _rows(buckets, table["block"][0].as_py(), block.keys, block.counts, tables)

    return ask


def _joined(table: pa.Table) -> tuple[list[slice], np.ndarray, np.ndarray, np.ndarray]:
    """Where each block's keys lie, all keys' numbers among the distinct ones, these, and their total counts."""
    keys = [unpack(x, np.uint64) for x in table["keys"].to_pylist()]
    ends = np.cumsum([len(x) for x in keys])
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(x, np.uint32) for x in table["counts"].to_pylist()])
    return [slice(e - len(x), e) for e, x in zip(ends, keys, strict=True)], which, distinct, np.bincount(which, counts, len(distinct))


def _answers(table: pa.Table, level: int, counts: list[bytes], more: list[bytes], totals: list[float]) -> pa.Table:
    n = table.num_rows
    return pa.table({
        "block": table["block"], "level": pa.array([level] * n, pa.int32()), "bucket": table["bucket"],
        "counts": pa.array(counts, pa.binary()), "more": pa.array(more, pa.binary()), "totals": pa.array([totals] * n, pa.list_(pa.float64()))})


def _answer_words(table: pa.Table) -> pa.Table:
    """Training count of each word, and the tables that serve it: one for each context and block."""
    parts, which, _, counts = _joined(table)
    tables = np.bincount(which, np.concatenate([unpack(x, np.uint32) for x in table["more"].to_pylist()]), len(counts))
    totals = [counts.sum(), (counts > 0).sum(), tables.sum(), (tables == 1).sum(), (tables == 2).sum()]
    c, t = counts.astype(np.uint32)[which], tables.astype(np.uint32)[which]
    return _answers(table, 0, [pack(c[p]) for p in parts], [pack(t[p]) for p in parts], [float(x) for x in totals])


def _ask_pairs(buckets: int, part_customers: int):
    def ask(documents: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(documents)
        block.hear(answers, buckets)
        keys, counts, first, _ = block.pairs(part_customers)
        context = block.context[first]
        wholes = np.where(block.known[context] >= part_customers, block.keys[context], np.uint64(0))
        parent = np.minimum(np.round(-np.log10(block.parent[block.word[first]]) * _EXACT), 65535).astype(np.uint16)
        return _rows(buckets, documents["block"][0].as_py(), keys, counts, parent, wholes)

    return ask


def _dishes(table: pa.Table) -> tuple[list[slice], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``_joined``, and the parent's probability of each distinct key's word."""
    runs, which, keys, counts = _joined(table)
    parent = np.empty(len(keys))
    parent[which] = 10 ** (np.concatenate([unpack(x, np.uint16) for x in table["more"].to_pylist()]) / -_EXACT)
    return runs, which, keys, counts.astype(np.int64), parent


def _part_of(keys: np.ndarray, part: int) -> slice:
    """Where the keys of a part lie among sorted ones."""
    return slice(*np.searchsorted(keys >> np.uint64(32), np.array([part, part + 1], np.uint64)))


def _gather_parts(table: pa.Table) -> pa.Table:
    """Counts of the words of each part of a busy restaurant in this bucket."""
    found = {}
    for parts, wholes in zip(table["parts"].to_pylist(), table["wholes"].to_pylist(), strict=True):
        if parts:
            found |= zip(unpack(parts, np.uint64).tolist(), unpack(wholes, np.int64).tolist(), strict=True)
    rows = []
    if found:
        _, _, keys, counts, parent = _dishes(table)
        one, two = int((counts == 1).sum()), int((counts == 2).sum())
        for part, whole in sorted(found.items()):
            own = _part_of(keys, part)
            rows.append((whole, table["bucket"][0].as_py(), part, counts[own].tobytes(), parent[own].tobytes(), one, two))
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
    names = ("whole", "bucket", "part", "counts", "parent", "one", "two")
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds, strict=True))})


def _seat_whole(table: pa.Table) -> pa.Table:
    """Seat a busy restaurant as a whole; the mean tables of each part's words, and of the restaurant."""
    table = table.sort_by([("bucket", "ascending"), ("part", "ascending")])
    each = [np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()]
    counts, parent = np.concatenate(each), np.concatenate([np.frombuffer(x) for x in table["parent"].to_pylist()])
    discount = discount_of(sum(table["one"].to_pylist()), sum(table["two"].to_pylist()))
    draw = np.random.default_rng(table["whole"][0].as_py() % 2**64)
    tables, total = sample_tables(np.zeros(len(counts), np.int64), counts, parent, discount, draw)
    n, ends = table.num_rows, np.cumsum([len(x) for x in each])[:-1]
    return pa.table({
        "bucket": table["bucket"], "part": table["part"], "tables": pa.array([x.tobytes() for x in np.split(tables, ends)], pa.binary()),
        "total": pa.array([float(total[0])] * n), "customers": pa.array([int(counts.sum())] * n), "discount": pa.array([discount] * n)})


def _answer_pairs(table: pa.Table, seated: pa.Table) -> pa.Table:
    """Predictive probability of each word in its context, over samples of the seating."""
    runs, which, keys, counts, parent = _dishes(table)
    there = seated.to_pylist()
    alone = np.ones(len(keys), bool)
    for row in there:
        alone[_part_of(keys, row["part"])] = False
    discount = discount_of((counts == 1).sum(), (counts == 2).sum())
    _, restaurant = np.unique(keys[alone] >> np.uint64(32), return_inverse=True)
    draw = np.random.default_rng(table["bucket"][0].as_py())
    tables, total = sample_tables(restaurant, counts[alone], parent[alone], discount, draw)
    chance = np.empty(len(keys))
    chance[alone] = predict(counts[alone], tables, parent[alone], np.bincount(restaurant, counts[alone])[restaurant], total[restaurant], discount)
    for row in there:
        own = _part_of(keys, row["part"])
        chance[own] = predict(counts[own], np.frombuffer(row["tables"]), parent[own], row["customers"], row["total"], row["discount"])
    told = np.minimum(np.round(-np.log10(np.maximum(chance, 1e-15)) * _EXACT), 65535).astype(np.uint16)[which]
    return _answers(table, 1, [b""] * len(runs), [pack(told[p]) for p in runs], [])


def predict(counts: np.ndarray, tables: np.ndarray, parent: np.ndarray, customers: np.ndarray | int, total: np.ndarray | float, discount: float) -> np.ndarray:
    """Probability of words from their customers and tables and those of their whole restaurant."""
    return (counts - discount * tables + (STRENGTH + discount * total) * parent) / (STRENGTH + customers)


def _score(buckets: int, part_customers: int):
    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(documents)
        block.hear(answers, buckets)
        keys, _, _, pair = block.pairs(part_customers)
        cuts, chance = bucket_cuts(keys, buckets), np.zeros(len(keys))
        for row in answers.select(["level", "bucket", "more"]).to_pylist():
            if row["level"] == 1:
                chance[cuts[row["bucket"]] : cuts[row["bucket"] + 1]] = unpack(row["more"], np.uint16) / -_EXACT
        starts = np.cumsum(block.sizes) - block.sizes
        known = block.known[block.word]
        plain = np.log10((known + 1) / (block.tokens + block.types + 1))
        n = len(starts)
        return pa.table({
            "doc_id": documents["doc_id"], "n_tokens": pa.array(block.sizes),
            "n_known": pa.array(np.add.reduceat((known > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(n, int(block.tokens))),
            "base_score": pa.array(np.add.reduceat(plain, starts)), "score": pa.array(np.add.reduceat(chance[pair], starts))})

    return score


def score_documents(documents: DataFrame, train: Column, part_customers: int = PART_CUSTOMERS) -> DataFrame:
    """log10 probability of every text under a model of the documents where ``train`` holds.

    Returns doc_id, n_tokens, n_known (tokens whose word occurs in training),
    train_tokens, base_score (add-one unigrams) and score.
    """
    texts = documents.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    dealt, count = deal(texts, more=("train",))
    words = dealt.groupBy("block").applyInArrow(_ask_words(count), _ASK).groupBy("bucket").applyInArrow(_answer_words, _ANSWER)
    pairs = dealt.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(_ask_pairs(count, part_customers), _ASK)
    wholes = pairs.groupBy("bucket").applyInArrow(_gather_parts, _PART).groupBy("whole").applyInArrow(_seat_whole, _SEATED)
    seated = pairs.groupBy("bucket").cogroup(wholes.groupBy("bucket")).applyInArrow(_answer_pairs, _ANSWER)
    return dealt.groupBy("block").cogroup(words.union(seated).groupBy("block")).applyInArrow(
        _score(count, part_customers), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
