"""Near-duplicate documents by an exact Jaccard join over groups.

Two texts are linked when their sets of word shingles have at least the given
Jaccard similarity.  Texts with equal sets count as one.  The others are
partitioned so that no link crosses two families: a set is dealt by hash into
more parts than two linked sets can differ in, so linked sets agree in a whole
part, and sets that agree in a part join one family.

Within a family sets are kept in groups of bounded size, each with the union
of its tokens.  How many of its tokens a set has in a group's union bounds its
overlap with every member, so it is compared only with groups that reach the
needed overlap.  Groups report the links that connect their members, never
all pairs, and sets that are connected already are not compared again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.bits import BITS, hash_filter, may_hold
from larder.llm.storage import saved, sent_if_small
from larder.llm.words import SPACED, lists, mixed, phrase_hash, shingles, words
from larder.operators.graph import linked_components

GROUP_TOKENS = 200_000
LEAST_FILL = 100  # tokens that a set counts for at least, so that groups of short texts stay small too
COLUMNS = 1024  # tokens compared at a time
RARE_SHARE = 0.6  # of a set's tokens, for which parts are planned
MARK_BYTES = 5
SLOT_MARKS = 1_000_000  # part marks that one task sorts at a time
TASKS_PER_CORE = 2  # that go through the slots
HELD_LINKS = 2_000_000  # links that such a task keeps to spare repeated ones
PAGE = 1 << 13  # counters that are added up together
MOST_COUNTED = (1 << 16) - 1
FEW = 8  # sets that may hold a token without making it common
MOST_COMMON = 0.05  # of all counters


def _sets(column: pa.Array, k: int):
    """Per part of a batch: first row, rows, and the distinct shingles with
    their rows, in order.  A text of fewer than k words is one shingle."""
    for w in words(column, SPACED):
        at, h = shingles(w, k)
        row = w.row[at]
        bounds = w.offsets
        short = np.flatnonzero((w.counts > 0) & (w.counts < k))
        if len(short):
            h = np.concatenate((h, [phrase_hash(w.hash[bounds[r] : bounds[r + 1]], bounds[r + 1] - bounds[r])[0] for r in short]))
            row = np.concatenate((row, short))
        order = np.lexsort((h, row))
        row, h = row[order], h[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
        yield w.first, w.rows, row[new], h[new]


def _sums(values: np.ndarray, key: np.ndarray, size: int) -> np.ndarray:
    """Sums modulo 2**64 by key; ``key`` must be sorted."""
    out = np.zeros(size, np.uint64)
    if len(key):
        start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        out[key[start]] = np.add.reduceat(values, start)
    return out


def _tallies(k: int):
    """How many sets hold the tokens of each counter, by page of counters."""

    def tallies(batches):
        total = np.zeros(1 << BITS, np.uint16)
        for batch in batches:
            for _, _, _, h in _sets(batch.column(0), k):
                place, n = np.unique(h >> np.uint64(64 - BITS), return_counts=True)
                total[place] = np.minimum(total[place] + n, MOST_COUNTED)
        pages = total.reshape(-1, PAGE)
        used = np.flatnonzero(pages.any(axis=1))
        for some in np.array_split(used, len(used) // 64 + 1):
            yield pa.RecordBatch.from_pydict({"page": some, "counts": pa.array([pages[i].tobytes() for i in some], pa.binary())})

    return tallies


def _added(table: pa.Table) -> pa.Table:
    """The sum of a page's counts over all tasks."""
    total = np.zeros(PAGE, np.int64)
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.uint16)
    total = np.minimum(total, MOST_COUNTED).astype(np.uint16)
    return pa.table({"page": table.column("page").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def common_tokens(texts: DataFrame, k: int) -> np.ndarray:
    """A filter for the tokens that most sets hold, counted over all ``texts``.

    Tokens share a fixed number of counters.  Common are those whose counter
    exceeds ``FEW`` and is among the fullest, so the filter never fills up,
    however many texts there are."""
    counts = np.zeros(1 << BITS, np.uint16)
    pages = texts.select("text").mapInArrow(_tallies(k), "page long, counts binary").groupBy("page").applyInArrow(_added, "page long, counts binary")
    for p in pages.collect():
        counts[p["page"] * PAGE : (p["page"] + 1) * PAGE] = np.frombuffer(bytes(p["counts"]), np.uint16)
    below = np.cumsum(np.bincount(counts, minlength=MOST_COUNTED + 1))
    least = max(FEW, int(np.searchsorted(below, (1 - MOST_COMMON) * len(counts))))
    return np.packbits(counts > least, bitorder="little")


def _set_print(h: np.ndarray, row: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One number for each set of ``n`` tokens."""
    return mixed(_sums(mixed(h), row, len(n)) + n.astype(np.uint64))


def _prints(k: int):
    def prints(batches):
        for batch in batches:
            for first, rows, row, h in _sets(batch.column(1), k):
                n = np.bincount(row, minlength=rows)
                sums = _set_print(h, row, n).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(n.astype(np.int64)), pa.array(sums, mask=n == 0)], names=["doc_id", "n", "print"]
                )

    return prints


def _part_marks(k: int, num: int, den: int, common: np.ndarray):
    """Marks of the parts of each set, with the set's print, by part of a batch.

    Sets of similar size share a scheme: with sizes up to M, linked sets differ
    in at most 2M(1-t)/(1+t) tokens, and so in no more parts.  That also holds
    when the tokens in the filter ``common`` are left out of every set, which
    keeps texts apart that only share a frequent passage.  Empty parts say
    nothing, so there are more parts than needed.  Where a set still fills too
    few, all its tokens are dealt, if need be by one hash after another; a
    partner with which it shares no filled part fills too few itself, and does
    so too.
    """
    t = num / den
    growth = -math.log(t)
    known: dict[int, tuple[int, int]] = {}

    def sizes(scheme: int) -> tuple[int, int]:
        """Parts that linked sets may differ in, and parts to make."""
        if scheme not in known:
            largest = math.exp(growth * (scheme + 1))
            differ = int(2 * largest * (den - num) / (den + num) + 1e-6)
            parts, fewest = differ + 1, largest * t * t * RARE_SHARE
            while parts - differ - 1 < parts * math.exp(-fewest / parts) + 2 * math.sqrt(parts * math.exp(-fewest / parts)) and parts < 4 * differ:
                parts += 1 + parts // 50
            known[scheme] = differ, parts
        return known[scheme]

    def deal(h: np.ndarray, scheme: int) -> list[np.ndarray]:
        differ, parts = sizes(scheme)
        out = []
        # Sets that may not differ at all are equal, and equal sets are one.
        for turn in range(64 if differ else 0):
            own = h if turn else h[~may_hold(common, h)]
            spread = mixed(own + np.uint64(turn * 7919 + 1))
            part = (spread % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            sums = _sums(mixed(spread[order]), part[order], parts)
            full = np.bincount(part, minlength=parts) > 0
            out.append(mixed(sums + np.arange(parts, dtype=np.uint64) * np.uint64(1_000_003) + np.uint64(scheme * 64 + turn))[full])
            if full.sum() > differ:
                break
        return out

    def marks(texts: pa.Array):
        for _, rows, row, h in _sets(texts, k):
            n = np.bincount(row, minlength=rows)
            ends = np.cumsum(n)
            prints = _set_print(h, row, n)
            found, owner = [], []
            for r in np.flatnonzero(n):
                scheme = int(math.log(n[r]) / growth + 1e-9)
                for own in (m for s in (scheme, scheme + 1) for m in deal(h[ends[r] - n[r] : ends[r]], s)):
                    found.append(own)
                    owner.append(np.full(len(own), prints[r]))
            if found:
                yield np.concatenate(found), np.concatenate(owner)

    return marks


def _packed_marks(part_marks, slots: int):
    """Part marks dealt into slots by hash."""

    def packed(batches):
        for batch in batches:
            for mark, owner in part_marks(batch.column(0)):
                slot = (mark % np.uint64(slots)).astype(np.int64)
                order = np.argsort(slot, kind="stable")
                mark, owner, slot = mark[order], owner[order], slot[order]
                start, length = _runs(slot)
                # Within a slot the upper bytes of a mark are enough: sets that meet by chance only join a family.
                upper = np.ascontiguousarray(mark.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES])
                ends = pa.py_buffer((np.append(start, len(slot)) * MARK_BYTES).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot[start]), pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, ends, pa.py_buffer(upper)]), lists(pa.array(owner.view(np.int64)), length)], names=["slot", "marks", "prints"]
                )

    return packed


def _marks_by_set(part_marks):
    """The marks of each set in one row."""

    def by_set(batches):
        for batch in batches:
            for mark, owner in part_marks(batch.column(0)):
                start, length = _runs(owner)
                yield pa.RecordBatch.from_arrays([pa.array(owner[start].view(np.int64)), lists(pa.array(mark.view(np.int64)), length)], names=["node", "marks"])

    return by_set


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and how long they are."""
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return start, np.diff(np.append(start, len(values)))


def _fewest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same sets as the given ones.  A set linked with
    several smaller ones keeps the smallest, and so do the others, which spares
    most links of large families."""
    order = np.lexsort((v, u))
    u, v = u[order], v[order]
    del order
    start, length = _runs(u)
    least = np.repeat(v[start], length)
    also = np.unique(np.stack((v, least))[:, v != least], axis=1)
    return np.concatenate((u[start], also[0])), np.concatenate((v[start], also[1]))


def _met(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sets that share a mark of the slot, linked with the smallest set that has it."""
    owner = table.column("prints").combine_chunks().flatten().to_numpy()
    whole = np.zeros((len(owner), 8), np.uint8)
    at = 0
    for marks in table.column("marks"):
        upper = np.frombuffer(marks.as_buffer(), np.uint8).reshape(-1, MARK_BYTES)
        whole[at : at + len(upper), 8 - MARK_BYTES :] = upper
        at += len(upper)
    # Millions of marks: what is no longer needed goes before the next step.
    mark = whole.view(">u8").ravel()
    mark = mark.byteswap(inplace=True).view(np.uint64)
    order = np.argsort(mark)
    owner, mark = owner[order], mark[order]
    del whole, order
    start, length = _runs(mark)
    del mark
    least = np.repeat(np.minimum.reduceat(owner, start), length) if len(start) else owner
    far = owner != least
    return _fewest(owner[far], least[far])


def _slot_tables(batches):
    """The rows of each slot as one table; they must come slot by slot."""
    rows, slot = [], None
    for batch in batches:
        slots = batch.column(0).to_numpy()
        for at, n in zip(*_runs(slots)):
            if rows and slots[at] != slot:
                yield pa.Table.from_batches(rows)
                rows = []
            slot = slots[at]
            rows.append(batch.slice(at, n))
    if rows:
        yield pa.Table.from_batches(rows)


def _met_in_slots(batches):
    """The links of all slots of a task.  Sets of a family meet in most slots;
    their link is kept and given once, not for every slot."""
    u = v = np.zeros(0, np.int64)
    for table in _slot_tables(batches):
        more = _met(table)
        u, v = _fewest(np.concatenate((u, more[0])), np.concatenate((v, more[1])))
        if len(u) > HELD_LINKS:
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])
            u = v = np.zeros(0, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def _sets_met(texts: DataFrame, part_marks, slots: int) -> DataFrame:
    """Links ``u, v`` between the sets of ``texts`` that share a mark.

    The number of slots grows with the marks, that of the tasks does not, so the
    links of a set do not become more with the number of texts."""
    tasks = min(slots, TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism)
    packed = texts.select("text").mapInArrow(_packed_marks(part_marks, slots), "slot long, marks binary, prints array<long>")
    dealt = packed.repartitionById(tasks, (F.col("slot") % tasks).cast("int")).sortWithinPartitions("slot")
    return dealt.mapInArrow(_met_in_slots, "u long, v long")


def _only(wanted: np.ndarray):
    """Rows that the filter lets through; the last column is their hash."""

    def only(batches):
        for batch in batches:
            keep = may_hold(wanted, batch.column(batch.num_columns - 1).to_numpy().view(np.uint64))
            yield batch.filter(pa.array(keep))

    return only


def _links_between(k: int, num: int, den: int):
    """Links between the sets of one or two groups, as a forest."""

    def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        flat = np.concatenate(a + b)
        _, place, count = np.unique(flat, return_inverse=True, return_counts=True)
        shared = count > 1
        number = np.cumsum(shared) - 1
        owner = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in a + b])
        owner, column = owner[shared[place]], number[place][shared[place]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        out = np.zeros((len(a), len(b)), dtype=np.float32)
        for low in range(0, int(shared.sum()), COLUMNS):
            i, j = np.searchsorted(column, (low, low + COLUMNS))
            m = np.zeros((len(a) + len(b), COLUMNS), dtype=np.float32)
            m[owner[i:j], column[i:j] - low] = 1
            out += m[: len(a)] @ m[len(a) :].T
        return out

    def links(table: pa.Table) -> pa.Table:
        sides, names, groups = [], [], np.array(table.column("grp"))
        for g in np.unique(groups):
            sets, prints = [], []
            for _, rows, row, h in _sets(table.column("text").filter(pa.array(groups == g)), k):
                n = np.bincount(row, minlength=rows)
                prints.append(_set_print(h, row, n))
                sets += np.split(h, np.cumsum(n)[:-1])
            sides.append(sets)
            names.append(np.concatenate(prints).view(np.int64))
        a, b = sides[0], sides[-1]
        union = np.unique(np.concatenate(b))
        size_b = np.array([len(x) for x in b])
        # A link needs the share t of the set's own tokens, and all of those lie in the union.
        opened = [i for i, x in enumerate(a) if den * np.isin(x, union, assume_unique=True).sum() >= num * len(x)]
        if not opened:
            return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64())})
        both = np.rint(overlaps([a[i] for i in opened], b)).astype(np.int64)
        size_a = np.array([len(a[i]) for i in opened])
        i, j = np.nonzero(den * both >= num * (size_a[:, None] + size_b - both))
        u, v = names[0][opened][i], names[-1][j]
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        kept = []
        for x, y in zip(u.tolist(), v.tolist()):
            p, q = root(x), root(y)
            if p != q:
                parent[p] = q
                kept.append((x, y))
        return pa.table({"u": pa.array([x for x, _ in kept], pa.int64()), "v": pa.array([y for _, y in kept], pa.int64())})

    return links


def _family_links(near: DataFrame, members: DataFrame, between, marks) -> DataFrame:
    """Links that connect the linked sets of every family.

    ``near`` holds the texts of ``members``.  Each group is compared with
    itself.  In families of several groups, the group with the largest class of
    linked sets then meets all others, since what links many sets also links
    the rest.  After that only sets that are not connected yet but share a mark
    are compared, so that a text is not sent to every group of its family.
    """

    def compared(rows: DataFrame) -> DataFrame:
        pairs = rows.select("component", F.least("grp", "other").alias("low"), F.greatest("grp", "other").alias("high"), "grp", "text")
        return saved(pairs.groupBy("component", "low", "high").applyInArrow(between, "u long, v long"), "set-links")

    def classes(links: DataFrame) -> DataFrame:
        found = linked_components(links).select("node", F.col("component").alias("class"))
        return saved(large.join(found, "node", "left").withColumn("class", F.coalesce("class", "node")), "set-links-found")

    links = compared(near.withColumn("other", F.col("grp")))
    large = members.filter("grps > 1").select("node", "component", "grp")
    if large.isEmpty():
        return links

    sizes = classes(links).groupBy("component", "grp", "class").count()
    lead = saved(sizes.groupBy("component").agg(F.max_by("grp", F.struct("count", "grp")).alias("lead")), "set-leads")
    near_large = near.filter("grps > 1")
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("grps") - 1), F.col("lead"))
    met = near_large.join(sent_if_small(lead), "component").withColumn("other", F.explode(F.when(F.col("grp") == F.col("lead"), others).otherwise(F.array("lead"))))
    links = links.union(compared(met))

    marked = near_large.select("text").mapInArrow(marks, "node long, marks array<long>").dropDuplicates(["node"])
    marked = saved(marked.join(classes(links), "node"), "marked-sets").withColumn("mark", F.explode("marks")).drop("marks")
    bounds = [F.min("class").alias("least"), F.max("class").alias("most")]
    apart = marked.groupBy("component", "mark").agg(*bounds).filter("least <> most").select("component", "mark")
    marked = saved(marked.join(apart, ["component", "mark"]), "set-marks")
    places = marked.groupBy("component", "mark", F.col("grp").alias("other")).agg(*bounds)
    visits = marked.join(places, ["component", "mark"]).filter("grp <> other and (least <> class or most <> class)").select("node", "other").distinct()
    return links.union(compared(near_large.join(sent_if_small(saved(visits, "set-visits")), "node")))


def near_duplicates(docs: DataFrame, k: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when ``den`` times the size of the intersection of
    their sets of k-word shingles is at least ``num`` times that of the union;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  A text of
    fewer than k words is one shingle.  Null texts and texts without words have
    none and are linked with nothing.  Sets count as equal when their 64-bit
    prints are.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    text = docs.select("doc_id", "text")
    read = saved(text.mapInArrow(_prints(k), f"doc_id {key}, n long, print long"), "set-prints")
    classes = read.filter("print is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    classes = saved(classes, "set-classes")
    copies = saved(read.select("doc_id").join(classes, "doc_id", "left_anti").distinct(), "set-copies")
    one_each = text.join(sent_if_small(copies), "doc_id", "left_anti")

    total = classes.agg(F.sum("n")).first()[0] or 0
    slots = max(1, math.ceil(4 * total * (den - num) / den / SLOT_MARKS), docs.sparkSession.sparkContext.defaultParallelism)
    common = common_tokens(one_each, k)
    part_marks = _part_marks(k, num, den, common)
    families = linked_components(_sets_met(one_each, part_marks, slots))

    fill = Window.partitionBy("component").orderBy("n", "node")
    members = saved(
        families.join(classes.select(F.col("print").alias("node"), "n", "doc_id"), "node")
        .withColumn("grp", F.floor(F.sum(F.greatest("n", F.lit(LEAST_FILL))).over(fill) / GROUP_TOKENS))
        .withColumn("grps", F.max("grp").over(Window.partitionBy("component")) + 1),
        "set-families",
    )
    # Few texts have such a partner; the filter spares moving the others.
    own = F.xxhash64("doc_id").alias("h")
    near = text.select("doc_id", "text", own).mapInArrow(_only(hash_filter(members.select(own), "h")), f"doc_id {key}, text string, h long")
    near = near.drop("h").join(sent_if_small(members), "doc_id")
    links = _family_links(near, members, _links_between(k, num, den), _marks_by_set(part_marks))
    found = linked_components(links).select(F.col("node").alias("print"), "component")
    classes = classes.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "component").select("print", "component_id")
    return read.join(named, "print", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
