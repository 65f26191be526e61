"""Groups of documents whose sets of word shingles are similar, found by an exact join.

1. A set can only have a partner if enough of its shingles occur in another
   set too. Shingles travel in sorted blocks to find that out; most documents
   drop out here. Equal sets are one set from the start.
2. Of what is left, small sets are joined on fixed-size subsets of their first
   shared shingles, and large sets scan the lists of single shingles. The
   size at which one gives way to the other minimises the rows that both cost.
3. Every set is first compared with a few promising ones that it shares a key with.
   Pairs within a component found that way need no look; all others that could
   still be similar are compared too, so no link is lost.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrecon.llm.components import connected_components
from claimrecon.llm.encoding import release_memory
from claimrecon.operators.sizing import materialize

SUBSET = 3
SMALLEST_PARTNERED = 3  # sets of one or two shingles are similar to equal sets only
SCAN_ROWS = 4  # times that a key of a scanned list is shuffled, against once for an enumerated subset
LEAST_PERCENT = 67  # below, different sets can be similar that share fewer than SUBSET shingles
LARGEST_ENUMERATED = 64
KEYS_BEFORE = 2
LOOKS = 2  # times that sets are compared with promising partners before all remaining pairs are
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 500_000, 1 << 16
PARTS_PER_PARTITION = 2  # of the shuffle; a task handles one part at a time
BLOCKS = "part int, kind string, ids binary, sets binary, sizes binary, shingles binary, owners binary"
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole sequence if it is shorter."""
    width = min(width, len(words))
    out = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for k in range(width):
        out = (out ^ words[k:k + len(out)]) * MIX
        out ^= out >> np.uint64(32)
    return np.unique(out)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def block(part: int, kind: str, **arrays: np.ndarray) -> dict:
    """A row of BLOCKS. Shingles are held as all first bytes, all second ones and so on: in order, their leading bytes then compress well."""
    if "shingles" in arrays:
        arrays["shingles"] = arrays["shingles"].astype(">u8").view(np.uint8).reshape(-1, 8).T
    return {"part": part, "kind": kind} | {name: values.tobytes() for name, values in arrays.items()}


def shared_blocks(sets: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, parts: int) -> Iterator[dict]:
    """Shingles known to occur in several sets, dealt by the set that has them."""
    part = part_of(sets, parts)
    order = np.argsort(part, kind="stable")
    sets, sizes, shingles = sets[order], sizes[order], shingles[order]
    cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[k], cuts[k + 1]
        yield block(int(k), "shared", sets=sets[a:b], sizes=sizes[a:b], shingles=shingles[a:b])


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    start = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)
    return start, np.diff(np.r_[start, len(ordered)])


def deal(ids: list[int], found: list[np.ndarray], parts: int) -> Iterator[dict]:
    """Blocks of one lot of documents: who has which set, shared shingles, and those still alone here."""
    sizes = np.array([len(x) for x in found], np.uint32)
    sets = np.array([xxhash.xxh3_64_intdigest(x.tobytes()) for x in found], np.uint64)
    yield block(ids[0] % parts, "document", ids=np.array(ids, np.int64), sets=sets, sizes=sizes)
    sets, first = np.unique(sets, return_index=True)
    sizes, found = sizes[first], [found[k] for k in first]
    shingles = np.concatenate(found)
    owners = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    start, length = runs(shingles)
    several = np.repeat(length > 1, length)
    yield from shared_blocks(sets[owners[several]], sizes[owners[several]], shingles[several], parts)
    for kind, values, who in (("alone", shingles[~several], owners[~several]), ("several", shingles[start[length > 1]], None)):
        cuts = np.searchsorted(part_of(values, parts), np.arange(parts + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[k], cuts[k + 1]
            if who is None:
                yield block(int(k), kind, shingles=values[a:b])
            else:
                here, owner = np.unique(who[a:b], return_inverse=True)  # else every part would get all sets of the lot
                yield block(int(k), kind, sets=sets[here], sizes=sizes[here], shingles=values[a:b], owners=owner.astype(np.uint16))


def as_batch(rows: list[dict]) -> pa.RecordBatch:
    names = {"part": pa.int32(), "kind": pa.string()} | dict.fromkeys(("ids", "sets", "sizes", "shingles", "owners"), pa.binary())
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(names.items())))


def shingle_blocks(documents: DataFrame, width: int, parts: int) -> DataFrame:
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held, hashes = [], [], 0, WordHashes()
        for batch in batches:
            for doc, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), strict=True):
                words = (text.as_py() or b"").lower().split()  # of bytes, which folds and splits ASCII only
                ids.append(doc)
                found.append(shingle_set(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), width))
                held += len(found[-1])
                if held >= BLOCK_SHINGLES or len(ids) == BLOCK_DOCUMENTS:
                    yield as_batch(list(deal(ids, found, parts)))
                    ids, found, held, hashes = [], [], 0, WordHashes()
        if ids:
            yield as_batch(list(deal(ids, found, parts)))
        release_memory()

    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(dealt, BLOCKS)


def joined(rows: list[dict], name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(row[name] or b"" for row in rows), dtype)


def joined_shingles(rows: list[dict]) -> np.ndarray:
    held = [np.frombuffer(row["shingles"], np.uint8).reshape(8, -1).T for row in rows]
    return np.ascontiguousarray(np.concatenate(held)).view(">u8").ravel().astype(np.uint64) if held else np.zeros(0, np.uint64)


def find_shared(blocks: DataFrame, parts: int) -> DataFrame:
    """Turn shingles that were alone in their lot but not in the corpus into shared ones; pass other blocks on."""
    def matched(table: pa.Table) -> pa.Table:
        release_memory()
        rows = table.to_pylist()
        out = [row for row in rows if row["kind"] in ("document", "shared")]
        alone = [row for row in rows if row["kind"] == "alone"]
        if alone:
            shingles = joined_shingles(alone)
            owners = [np.frombuffer(row["owners"], np.uint16) for row in alone]
            sets = np.concatenate([np.frombuffer(row["sets"], np.uint64)[who] for row, who in zip(alone, owners, strict=True)])
            sizes = np.concatenate([np.frombuffer(row["sizes"], np.uint32)[who] for row, who in zip(alone, owners, strict=True)])
            order = np.argsort(shingles, kind="stable")
            shingles, sets, sizes = shingles[order], sets[order], sizes[order]
            start, length = runs(shingles)
            elsewhere = np.isin(shingles[start], joined_shingles([row for row in rows if row["kind"] == "several"]))
            shared = np.repeat(elsewhere | (np.minimum.reduceat(sets, start) != np.maximum.reduceat(sets, start)), length)
            out += shared_blocks(sets[shared], sizes[shared], shingles[shared], parts)
        return pa.Table.from_batches([as_batch(out)])

    return blocks.groupBy("part").applyInArrow(matched, BLOCKS)


def document_sets(blocks: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id of every document."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                arrays = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.uint32).astype(np.int64), np.frombuffer(row["sets"], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["doc_id", "n_shingles", "set_id"])

    return blocks.where("kind = 'document'").mapInArrow(unpacked, "doc_id long, n_shingles long, set_id long")


def candidate_sets(blocks: DataFrame, percent: int) -> DataFrame:
    """set_id, size and sorted shared shingles of the sets that share enough of them to have a partner."""
    def gathered(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sets, sizes, shingles = joined(rows, "sets", np.uint64), joined(rows, "sizes", np.uint32), joined_shingles(rows)
        order = np.lexsort((shingles, sets))
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        new = np.r_[True, (sets[1:] != sets[:-1]) | (shingles[1:] != shingles[:-1])][:len(sets)]  # copies in several lots
        sets, sizes, shingles = sets[new], sizes[new].astype(np.int64), shingles[new]
        start, length = runs(sets)
        enough = (100 * length >= percent * sizes[start]) & (sizes[start] >= SMALLEST_PARTNERED)
        start, length = start[enough], length[enough]
        held = pa.array([shingles[a:a + n].tobytes() for a, n in zip(start, length, strict=True)], pa.binary())
        return pa.table([pa.array(sets[start].view(np.int64)), pa.array(sizes[start]), pa.array(length), held], ["set_id", "size", "n_shared", "shared"])

    return blocks.where("kind = 'shared'").groupBy("part").applyInArrow(gathered, "set_id long, size long, n_shared long, shared binary")


def keys_needed(size: int, shared: int, percent: int, subset: int) -> int:
    """How many of a set's first shared shingles hold ``subset`` that any similar set has among its own."""
    return shared - -(-percent * size // 100) + subset


def size_boundary(sets: DataFrame, percent: int) -> int:
    """The largest size to enumerate subsets for, so that subsets and scanned list entries cost the fewest rows."""
    small = sets.where(F.col("size") <= LARGEST_ENUMERATED).groupBy("size", "n_shared").count().collect()  # at most 64 x 64 rows

    def cost(boundary: int) -> int:
        total = 0
        for size, shared, n in small:
            if size <= boundary:
                total += n * comb(keys_needed(size, shared, percent, SUBSET), SUBSET)
            if 100 * size > percent * boundary:
                total += n * SCAN_ROWS * keys_needed(size, shared, percent, 1)
        return total

    return min(range(LARGEST_ENUMERATED + 1), key=cost)


def join_keys(size: Column, shared: Column, percent: int, boundary: int) -> Column:
    """Subset keys of small sets; single shingles of large sets and of small ones that a large one may match; in order."""
    @F.arrow_udf("array<long>")
    def keys(sizes: pa.Array, held: pa.Array) -> pa.Array:
        out = []
        for n, data in zip(sizes.to_pylist(), held.to_pylist(), strict=True):
            values, own = np.frombuffer(data, np.uint64), []
            if n <= boundary:
                first = values[:keys_needed(n, len(values), percent, SUBSET)].tolist()
                own = [xxhash.xxh3_64_intdigest(np.array(x, np.uint64).tobytes()) for x in combinations(first, SUBSET)]
            if 100 * n > percent * boundary:
                own += values[:keys_needed(n, len(values), percent, 1)].tolist()
            out.append(np.sort(np.array(own, np.uint64).view(np.int64)))
        return pa.array(out, pa.list_(pa.int64()))

    return keys(size, shared)


def keyed(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """One row for each set and key, with the few keys that come ``before`` it in the set's order.

    Two sets have none of them in common at their first common key, and mostly
    some at any later one. So pairs can be told that were met before.
    """
    keys = sets.select("set_id", "size", "n_shared", join_keys(F.col("size"), F.col("shared"), percent, boundary).alias("keys"))
    return keys.select("set_id", "size", "n_shared", "keys", F.posexplode("keys").alias("at", "key")).withColumn(
        "before", F.slice("keys", F.greatest(F.col("at") - KEYS_BEFORE, F.lit(0)) + 1, F.least("at", F.lit(KEYS_BEFORE)))).drop("keys", "at")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set_ids whose Jaccard similarity is ``percent`` or more."""
    @F.arrow_udf("long")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        both = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in both], pa.int64())

    left = sets.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("shared").alias("shared_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("shared_b"))
    measured = pairs.join(left, "a").join(right, "b").select("a", "b", "size_a", "size_b", common("shared_a", "shared_b").alias("n"))
    return measured.where(100 * F.col("n") >= percent * (F.col("size_a") + F.col("size_b") - F.col("n"))).select("a", "b")


def band(size: Column) -> Column:
    """Sizes within about 10 % of one another."""
    return F.floor(F.log(size.cast("double")) / 0.1)


def parity(shared: Column) -> Column:
    """512 bits, each the parity of the shingles that fall on it.

    Two sets differ by at least as many shingles as their parities by bits,
    so unlike pairs can be told without reading the sets.
    """
    @F.arrow_udf("array<long>")
    def bits(held: pa.Array) -> pa.Array:
        counts = (np.bincount((np.frombuffer(x, np.uint64) & np.uint64(511)).astype(np.int64), minlength=512) & 1 for x in held.to_pylist())
        return pa.array([np.packbits(x.astype(np.uint8)).view(np.int64) for x in counts], pa.list_(pa.int64()))

    return bits(shared)


def differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(8)), F.lit(0))


def promise(turn: int, percent: int) -> Column:
    """Order of partners to try: first those that share enough to match a set of their own size, in another order each turn."""
    return F.struct((100 + percent) * F.col("n_shared") >= 2 * percent * F.col("size"), F.xxhash64("set_id", F.lit(turn)), F.col("set_id"))


def best_partners(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """One pair (a, b) for each set: the most promising set of its size that it shares a key with."""
    members = members.withColumn("band", band(F.col("size")))
    best = members.groupBy("key", "band").agg(F.max(promise(turn, percent)).alias("best"), F.count("*").alias("n")).where("n > 1").drop("n")
    return members.join(best, ["key", "band"]).groupBy("set_id").agg(F.max("best").alias("best")).select(F.col("set_id").alias("a"), F.col("best.set_id").alias("b")).where("a <> b")


def open_lists(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of keys that several components share, with their ``root`` and the key's ``main`` component."""
    known = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    counted = known.groupBy("key", "root").count()
    main = counted.groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n")).where("n > 1").select("key", "main")
    return known.join(main, "key").withColumn("band", band(F.col("size")))


def best_in_main(open_: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of the sets outside a key's main component with the most promising set of their size in it."""
    best = open_.where("root = main").groupBy("key", "band").agg(F.max(promise(turn, percent))["set_id"].alias("b"))
    return open_.where("root <> main").join(best, ["key", "band"]).select(F.col("set_id").alias("a"), "b").distinct()


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """node and root of every set that similar pairs connect to a smaller set_id."""
    boundary = size_boundary(sets, percent)
    members = materialize(keyed(sets, percent, boundary), "keys")

    links, roots = None, None
    for turn in range(LOOKS):
        chosen = best_partners(members, turn, percent) if roots is None else best_in_main(open_lists(members, roots), turn, percent)
        found = materialize(similar(chosen, sets, percent), "links")
        links = links.union(found) if links else found
        roots = connected_components(links)

    parities = materialize(sets.select("set_id", parity(F.col("shared")).alias("bits")), "parities")
    open_ = materialize(open_lists(members, roots), "open").join(parities, "set_id")
    # A set outside its list's main component may still match sets of other components, of sizes that allow it.
    most = F.least(100 * F.col("size") / percent, F.col("n_shared") * (100 + percent) / percent - F.col("size"))
    least = F.col("size") * percent / 100
    outside = open_.where("root <> main and " + f"n_shared * {100 + percent} >= {percent} * size * (1 + {percent} / 100)").select(
        "key", F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("n_shared").alias("shared_a"), F.col("root").alias("root_a"), F.col("bits").alias("bits_a"), F.col("before").alias("before_a"),
        F.explode(F.sequence(band(least), F.greatest(band(least), band(most)))).alias("band"))
    others = open_.select("key", F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("n_shared").alias("shared_b"), F.col("root").alias("root_b"), F.col("bits").alias("bits_b"), F.col("before").alias("before_b"),
                          (F.col("root") == F.col("main")).alias("in_main"), band(F.col("size")).alias("band"))
    apart = differing_bits("bits_a", "bits_b") + F.col("size_a") - F.col("shared_a") + F.col("size_b") - F.col("shared_b")
    pairs = outside.join(others, ["key", "band"]).where(
        (F.col("root_a") != F.col("root_b")) & (F.col("in_main") | (F.col("a") < F.col("b")))
        & ((100 + percent) * F.least("shared_a", "shared_b") >= percent * (F.col("size_a") + F.col("size_b")))
        & ((100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b")))
        & ~F.arrays_overlap("before_a", "before_b")).select("a", "b").distinct()
    return connected_components(links.union(similar(pairs, sets, percent)))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are runs without ASCII white space, A-Z in lower case. Documents
    link when their sets of ``width``-word shingles have a Jaccard similarity
    of ``percent`` or more; component_id is the smallest doc_id that links
    reach. A text with fewer words is one shingle. Texts that are NULL or have
    no word have no shingles and are their own component. Rows with a NULL
    doc_id can't be named and are left out; repeated rows are returned each.
    Other columns are not read. ``percent`` must be 67 to 100.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be {LEAST_PERCENT} to 100, not {percent}")
    parts = PARTS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(find_shared(shingle_blocks(documents, width, parts), parts), "shingles")
    sets = materialize(candidate_sets(blocks, percent), "sets")
    roots = linked_sets(sets, percent)
    rows = document_sets(blocks).join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = rows.groupBy("root").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "root").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))
