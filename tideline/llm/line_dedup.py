"""Corpus-wide exact and near-duplicate line removal, using only DataFrame functions.

Each line gets a MinHash signature of its character shingles. Lines that match in an LSH band become
candidates, unless the rest of the signature shows the match to be a chance collision. Candidates
are verified by exact Jaccard similarity, union-find groups the verified pairs into connected
components, and one line is kept per component.
"""

import math
import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import evaluate_once
from tideline.llm.linking import link_groups, split_sparse, join_pair_attributes
from tideline.llm.union_find import UnionFind
from tideline.llm.workspace import workspace
from tideline.operators.skew import LookupTable
from tideline.sources.scratch import materialize, new_scratch_path

# UTF-32 is fixed-width, so characters can be indexed without scanning the line.
_CHAR_BYTES = 4
# Hashing shingles as columns uses codegen, unlike array functions, and amortises per-row overhead.
# With several times as many columns, the JVM would no longer optimise the aggregation over them.
_HASH_COLUMNS = [f"hash_{number}" for number in range(16)]
# About _BELOW_CEILING shingles hash below a line's ceiling, plus one per _CEILING_SPAN shingles.
_BELOW_CEILING, _CEILING_SPAN = 12, 128
_PARITY_WORDS = 16
# A compact signature packs the low seven bits of each MinHash, nine per 64-bit word.
_LANE_BITS, _LANES = 7, 9
_SIEVE_WORDS = 2**18
# Buckets with up to this many lines get an all-pairs comparison in a single pass.
_SMALL_BUCKET_SIZE = 32


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for line deduplication.

    Lines are similar if their sets of `shingle_chars`-character shingles have a Jaccard similarity
    of at least `min_percent`. A line shorter than a shingle counts as a single shingle. The default
    bands find 99.1% of the pairs at 80% similarity and 99.99% of those at 90%. With the defaults,
    changing one mid-line character changes five shingles, so lines of 49 characters or more remain
    similar.
    """

    shingle_chars: int = 5
    min_percent: int = 80
    bands: int = 9
    band_rows: int = 4

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity become candidates."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def max_disagreements(self) -> int:
        """Return the maximum number of MinHash mismatches allowed for a candidate pair.

        Fewer than one in a million pairs of similar lines that share a bucket exceed this limit.
        """
        trials = (self.bands - 1) * self.band_rows
        p = 1 - self.min_percent / 100
        pmf = [
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n)
            for n in range(trials + 1)
        ]
        return next(n for n in range(trials + 1) if sum(pmf[n + 1 :]) < 1e-6)


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return all `docs` rows with duplicate lines removed from `text` and counted in `n_removed`.

    Lines are split on "\\n". Each connected component keeps its first line in the document with the
    smallest `doc_id` (nulls last). Whitespace-only lines are always kept. Null text stays null, and
    text that loses all its lines becomes empty. Rows with the same `doc_id` and `text` count as one
    document and get the same result. Other columns pass through, except that an existing
    `n_removed` is replaced. Lines of any length are compared in full, and the threshold is
    inclusive. Lines are identified by 64-bit hashes, and shingles by 63-bit hashes.
    """
    with _use_hash_tuned_conf(docs.sparkSession), workspace(
        docs.sparkSession
    ) as persist:
        removals = persist(_find_lines_to_remove(_explode_lines(docs), similarity))
    rows = docs.select(_document_key(), F.struct("*").alias("row"))
    rows = rows.join(removals, "document", "left")
    is_changed = F.col("removed").isNotNull()
    text = F.col("row.text")
    rows = rows.withColumn(
        "lines", evaluate_once(F.when(is_changed, F.split(text, "\n")))
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    deduped_text = F.array_join(
        F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
    )
    row = (
        F.col("row")
        .withField("text", F.when(is_changed, deduped_text).otherwise(text))
        .withField("n_removed", F.when(is_changed, F.size("removed")).otherwise(0))
    )
    return rows.select(F.inline(F.array(row)))


@contextmanager
def _use_hash_tuned_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for hashes, which don't benefit from dictionary encoding or sorting.

    A join skips its sorts only if adaptive execution finds all partitions of one side small.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    tuned_conf = {
        "parquet.enable.dictionary": "false",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }
    unset_keys = [key for key in tuned_conf if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, tuned_conf[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _document_key() -> Column:
    """Build a key that identifies a document and sorts in order of precedence."""
    parts = (
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    return F.struct(*parts).alias("document")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its position (`place`) and hash (`node`)."""
    # Checking the first character avoids the regex for most lines.
    is_non_blank = (F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S")
    return (
        docs.select(_document_key(), "text")
        .select("document", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .where(is_non_blank)
        .selectExpr(
            "struct(document, number) AS place", "xxhash64(line) AS node", "line"
        )
    )


def _find_lines_to_remove(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each `document` that has lines to remove, with their indices in `removed`."""
    with workspace(lines.sparkSession) as persist:
        signatures = _compute_band_keys(lines, similarity)
        sparse_pairs, dense_members = map(
            persist, _find_candidates(signatures, similarity)
        )
        dense_nodes = dense_members.select("node")
        paired = sparse_pairs.select(F.explode(F.array("a", "b")).alias("node")).union(
            dense_nodes
        )
        exact_duplicates = signatures.where("copies > 1").select("node", F.lit(False))
        flagged = paired.withColumn("is_paired", F.lit(True)).union(exact_duplicates)
        candidates = persist(
            flagged.groupBy("node").agg(F.max("is_paired").alias("is_paired"))
        )
    candidate_lines = materialize(
        _join_with_bitmap_filter(lines, candidates, "node").select(
            "place", "node", F.when(F.col("is_paired"), F.col("line")).alias("line")
        )
    )
    texts = materialize(
        _count_line_occurrences(candidate_lines.where("line IS NOT NULL"))
    )
    return _find_component_duplicates(
        candidate_lines,
        _cluster_similar_lines(sparse_pairs, dense_members, texts, similarity),
    )


def _count_line_occurrences(lines: DataFrame) -> DataFrame:
    return lines.groupBy("node", "line").agg(F.count("*").alias("copies"))


def _find_component_duplicates(lines: DataFrame, components: UnionFind) -> DataFrame:
    """Return the line indices to remove from each document so that one line per component remains.

    Only the first occurrence of each line needs a component lookup. The retained indices are then
    subtracted from each document's candidate indices.
    """
    earliest = F.min("place").alias("place")
    retained = (
        components.find(lines.groupBy("node").agg(earliest))
        .groupBy("root")
        .agg(earliest)
    )
    positions = lines.selectExpr("place.document", "place.number", "int(NULL) AS kept")
    positions = positions.union(
        retained.selectExpr("place.document", "int(NULL)", "place.number")
    )
    removed = F.array_except(F.collect_list("number"), F.collect_list("kept")).alias(
        "removed"
    )
    return positions.groupBy("document").agg(removed).where("size(removed) > 0")


def _compute_band_keys(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each distinct line's count (`copies`), compact `signature` and LSH `buckets`.

    The arrays are materialized as one column per element, which is faster to read.
    """
    spark = lines.sparkSession
    main_path = new_scratch_path(spark, "signed")
    retry_path = new_scratch_path(spark, "signed")
    signatures = materialize(
        _build_lsh_columns(_compute_capped_minhashes(lines, similarity), similarity),
        main_path,
    )
    inexact_nodes = materialize(signatures.where("NOT is_exact").select("node"))
    if not inexact_nodes.isEmpty():
        retry_lines = _join_with_bitmap_filter(
            lines.select("node", "line"), inexact_nodes, "node"
        )
        materialize(
            _build_lsh_columns(
                _compute_exact_minhashes(retry_lines, similarity), similarity
            ),
            retry_path,
        )
        signatures = (
            spark.read.schema(signatures.schema)
            .parquet(main_path, retry_path)
            .where("is_exact")
        )
    arrays = [
        F.array(
            [column for column in signatures.columns if column.startswith(name)]
        ).alias(name)
        for name in ("signature", "buckets")
    ]
    return signatures.select("node", "copies", *arrays)


def _generate_permutations(similarity: LineSimilarity) -> list[tuple[int, int]]:
    """Return each MinHash's bit rotation and XOR mask for `_build_permutation_sql`, in band order.

    The rows of a band rotate different bits to the front, which makes them independent. The masks
    of the bands are evenly spaced, so that they tend to select different shingles.
    """
    rng = random.Random(0)
    rotations = range(0, 64, math.ceil(64 / similarity.band_rows))
    return [
        (rotation, (band * 2**64 + rng.getrandbits(64)) // similarity.bands - 2**63)
        for band, rotation in product(range(similarity.bands), rotations)
    ]


def _build_permutation_sql(value: str, turn: int, mask: int) -> str:
    return (
        f"(shiftleft({value}, {turn}) | shiftrightunsigned({value}, {-turn})) ^ {mask}L"
    )


def _compute_capped_minhashes(
    lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute each distinct line's `copies` and MinHashes (`min_<n>`), capped at a ceiling.

    Starting from a low ceiling means the running minimum rarely changes, which helps CPU branch
    prediction. Lines with few distinct shingles for their length may have no hash below the
    ceiling, so the values are true MinHashes only where `is_exact` is true.
    """
    n_shingles = f"(last DIV {_CHAR_BYTES} + 1)"
    scaled_fraction = f"least({_BELOW_CEILING << 20} DIV {n_shingles} + {2**20 // _CEILING_SPAN}, {2**20 - 1})"
    ceiling = f"shiftleft({scaled_fraction} - {2**19}, 44) AS ceiling"

    def build_minhash(index: int, turn: int, mask: int) -> Column:
        permuted = ", ".join(
            _build_permutation_sql(name, turn, mask) for name in _HASH_COLUMNS
        )
        return F.expr(f"min(least(ceiling, {permuted})) AS min_{index}")

    minhashes = [
        build_minhash(n, *permutation)
        for n, permutation in enumerate(_generate_permutations(similarity))
    ]
    max_minhash = F.array_max(F.array([f"min_{n}" for n in range(len(minhashes))]))
    return (
        _with_shingle_hashes(lines.select("node", "line"), similarity)
        .selectExpr("node", "start", ceiling, *_HASH_COLUMNS)
        .groupBy("node")
        .agg(
            F.expr("count_if(start = 1) AS copies"),
            F.min("ceiling").alias("ceiling"),
            *minhashes,
        )
        .withColumn("is_exact", max_minhash < F.col("ceiling"))
    )


def _compute_exact_minhashes(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each distinct line's `copies` and uncapped MinHashes, using one row per shingle."""
    minhashes = [
        F.expr(f"min({_build_permutation_sql('shingle', rotation, mask)}) AS min_{n}")
        for n, (rotation, mask) in enumerate(_generate_permutations(similarity))
    ]
    shingles = _explode_distinct_shingles(_count_line_occurrences(lines), similarity)
    return shingles.groupBy("node", "copies").agg(
        F.lit(True).alias("is_exact"), *minhashes
    )


def _build_lsh_columns(minhashes: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace the MinHash columns with one column per signature word and one per LSH bucket."""
    minhash_cols = [f"min_{n}" for n in range(len(_generate_permutations(similarity)))]
    lanes = [
        f"shiftleft({column} & {2**_LANE_BITS - 1}, {n % _LANES * _LANE_BITS})"
        for n, column in enumerate(minhash_cols)
    ]
    words = [
        f"{' | '.join(lanes[n : n + _LANES])} AS signature_{n // _LANES}"
        for n in range(0, len(lanes), _LANES)
    ]
    band_rows = len(minhash_cols) // similarity.bands
    buckets = [
        f"xxhash64({band}, {', '.join(minhash_cols[band * band_rows : (band + 1) * band_rows])}) AS buckets_{band}"
        for band in range(similarity.bands)
    ]
    return minhashes.selectExpr("node", "copies", "is_exact", *words, *buckets)


def _count_signature_words(similarity: LineSimilarity) -> int:
    return math.ceil(similarity.bands * similarity.band_rows / _LANES)


def _signatures_are_similar(a: Column, b: Column, similarity: LineSimilarity) -> Column:
    """Check whether two compact signatures differ in few enough lanes to be a possible match."""
    low_bits = sum(1 << lane * _LANE_BITS for lane in range(_LANES))
    high_bits = low_bits << _LANE_BITS - 1

    def count_mismatches(word_index: int) -> Column:
        # The addition carries into a lane's high bit if any of its lower bits is set.
        diff = a[word_index].bitwiseXOR(b[word_index])
        carried = (
            diff.bitwiseAND(high_bits - low_bits) + (high_bits - low_bits)
        ).bitwiseOR(diff)
        return F.bit_count(carried.bitwiseAND(high_bits))

    word_indices = range(_count_signature_words(similarity))
    return sum(map(count_mismatches, word_indices)) <= similarity.max_disagreements()


def _find_candidates(
    signatures: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs from `split_sparse` and the buckets (`group`, `node`) of high-degree lines.

    The larger the corpus, the more lines collide in small buckets by chance. Their signatures are
    shuffled once and never materialized. Only large buckets, plus the bitmap filter's few false
    positives, are split into slices.
    """
    may_link = partial(_signatures_are_similar, similarity=similarity)
    entries = signatures.selectExpr(
        "explode(buckets) AS group", "node", "signature AS traits"
    )
    shared_buckets = materialize(entries.groupBy("group").count().where("count > 1"))
    large_bitmap = materialize(
        _build_bitmap_filter(
            shared_buckets.where(F.col("count") > _SMALL_BUCKET_SIZE), "group"
        )
    )
    small_bitmap = materialize(
        _build_bitmap_filter(
            _apply_bitmap_filter(shared_buckets, large_bitmap, "group", "left_anti"),
            "group",
        )
    )
    counts = _apply_bitmap_filter(shared_buckets, large_bitmap, "group").hint(
        "shuffle_hash"
    )
    members = materialize(
        _apply_bitmap_filter(entries, large_bitmap, "group").join(counts, "group")
    )
    sparse_pairs, dense_nodes = split_sparse(
        members, may_link, _apply_bitmap_filter(entries, small_bitmap, "group")
    )
    dense_members = _join_with_bitmap_filter(
        signatures, dense_nodes, "node"
    ).selectExpr("explode(buckets) AS group", "node")
    return sparse_pairs, dense_members.join(shared_buckets, "group", "left_semi")


def _join_with_bitmap_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join `rows` on a hashed `key` to a materialized `lookup` that matches few of them.

    A bitmap filter drops most unmatched rows before the shuffle.
    """
    return _apply_bitmap_filter(rows, _build_bitmap_filter(lookup, key), key).join(
        lookup.hint("shuffle_hash"), key
    )


def _build_bitmap_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a fixed-size bitmap of each hashed `key` in `rows`. False positives are possible."""
    word, bit = _build_bitmap_slot_sql(key)
    return rows.groupBy(F.expr(f"{word} AS word")).agg(F.expr(f"bit_or({bit}) AS bits"))


def _apply_bitmap_filter(
    rows: DataFrame, bitmap: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the `rows` whose `key` is set in `bitmap`, or all other rows if `how` is "left_anti"."""
    word, bit = _build_bitmap_slot_sql(key)
    return rows.join(
        F.broadcast(bitmap), F.expr(f"word = ({word}) AND (bits & {bit}) <> 0"), how
    )


def _build_bitmap_slot_sql(key: str) -> tuple[str, str]:
    return (
        f"shiftright({key}, 6) & {_SIEVE_WORDS - 1}",
        f"shiftleft(1L, int({key} & 63))",
    )


def _cluster_similar_lines(
    sparse_pairs: DataFrame,
    dense_members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
) -> UnionFind:
    """Cluster the similar lines in `sparse_pairs` and within the buckets of `dense_members`.

    Sketches are only worth computing for `dense_members`. In each of their buckets, the most
    frequent line makes the best centre.
    """
    threshold = similarity.min_percent

    def may_link(a: Column, b: Column) -> Column:
        xor_words = (
            a["parities"][n].bitwiseXOR(b["parities"][n]) for n in range(_PARITY_WORDS)
        )
        min_distance = F.greatest(
            sum(map(F.bit_count, xor_words)), F.abs(a["size"] - b["size"])
        )
        return (100 + threshold) * min_distance <= (100 - threshold) * (
            a["size"] + b["size"]
        )

    def verify(pairs: DataFrame) -> DataFrame:
        return _filter_similar_pairs(
            join_pair_attributes(pairs, texts, "line"), similarity
        )

    dense_texts = texts.join(dense_members.select("node").distinct(), "node")
    features = F.struct((-F.col("copies")).alias("rarity"), "size", "parities").alias(
        "traits"
    )
    members = dense_members.join(
        _compute_parity_sketches(dense_texts, similarity), "node"
    ).select("group", "node", features)
    return link_groups(materialize(members), may_link, verify, sparse_pairs)


def _filter_similar_pairs(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Keep the pairs (`a`, `b`) whose `a_line` and `b_line` meet the Jaccard similarity threshold.

    The shingle hashes of both lines are sorted together, with the lowest bit marking their side.
    Adjacent hashes differ in only that bit for a shared shingle, and in higher bits for a new one.
    """
    a_hashes = _hash_shingles(
        "a_line", similarity, lambda shingle: shingle.bitwiseAND(-2)
    )
    b_hashes = _hash_shingles(
        "b_line", similarity, lambda shingle: shingle.bitwiseOR(1)
    )
    size_exprs = (
        "count_if(step = 1) AS shared",
        "1 + count_if(step NOT IN (0, 1)) AS total",
    )
    return (
        pairs.repartition("a", "b")
        .select("a", "b", F.sort_array(F.concat(a_hashes, b_hashes)).alias("merged"))
        .selectExpr("*", "posexplode_outer(merged) AS (n, shingle)")
        .selectExpr("a", "b", "shingle ^ get(merged, n - 1) AS step")
        .groupBy("a", "b")
        .agg(*map(F.expr, size_exprs))
        .where(f"100 * shared >= {similarity.min_percent} * total")
        .select("a", "b")
    )


def _compute_parity_sketches(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's distinct shingle count (`size`) and parity sketch (`parities`).

    Each distinct shingle flips one bit. Shared shingles cancel out, so the Hamming distance between
    two sketches is a lower bound on the size of the sets' symmetric difference. This rejects most
    near misses without reading their text, and has no false negatives.
    """
    word = f"pmod(shiftright(shingle, 6), {_PARITY_WORDS}) AS word"
    words = [
        F.expr(f"bit_xor(bit) FILTER (WHERE word = {n})") for n in range(_PARITY_WORDS)
    ]
    return (
        _explode_distinct_shingles(texts, similarity)
        .selectExpr("node", "copies", word, "shiftleft(1L, int(shingle & 63)) AS bit")
        .groupBy("node", "copies")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.zeroifnull, words)).alias("parities"),
        )
    )


def _explode_distinct_shingles(
    texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Explode each line's distinct shingles, partitioned by `node` so grouping needs no shuffle."""
    return (
        texts.repartition("node")
        .select(
            "node",
            "copies",
            F.array_distinct(_hash_shingles("line", similarity)).alias("shingles"),
        )
        .select("node", "copies", F.explode_outer("shingles").alias("shingle"))
    )


def _hash_shingles(
    line_col: str,
    similarity: LineSimilarity,
    tag: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Return an array of all shingle hashes of `line_col`, with `tag` applied to each."""
    width = _CHAR_BYTES * similarity.shingle_chars

    def compute_hashes(chars: Column) -> Column:
        last_start = F.greatest(F.length(chars) - width + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(_CHAR_BYTES))
        return F.transform(
            starts, lambda start: tag(F.xxhash64(F.substring(chars, start, width)))
        )

    # A lambda argument is encoded only once; a column would be copied at every reference.
    return F.transform(F.array(F.encode(line_col, "UTF-32")), compute_hashes)[0]


def _with_shingle_hashes(rows: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Explode each `line` into rows of shingle hashes, held in `_HASH_COLUMNS`.

    The last row is padded by repeating the last shingle.
    """
    width = _CHAR_BYTES * similarity.shingle_chars
    last_start = f"greatest(length(chars) - {width} + 1, 1)"
    hashes = [
        f"xxhash64(substring(chars, least(start + {_CHAR_BYTES * n}, last), {width})) AS {name}"
        for n, name in enumerate(_HASH_COLUMNS)
    ]
    return (
        rows.withColumn("chars", evaluate_once(F.encode("line", "UTF-32")))
        .withColumn("last", F.expr(last_start))
        .withColumn(
            "start",
            F.expr(f"explode(sequence(1, last, {_CHAR_BYTES * len(_HASH_COLUMNS)}))"),
        )
        .selectExpr("*", *hashes)
    )
