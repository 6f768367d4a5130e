"""Corpus-wide removal of duplicate and near-duplicate lines.

Each normalised line gets a 128-bit SimHash (Charikar, 2002) of its words, and short lines get a
second one of their character trigrams. Lines with close hashes are linked if their edit similarity
confirms the match. The search has three stages, all of which run in the JVM:

1. Group lines that match on one of four 32-bit blocks. This is cheap, but only guarantees recall
   up to a Hamming distance of three.
2. Search for each hash among lines of similar length. This finds all close pairs except those
   within dense clusters. Each component is verified against two of its neighbours, which merges
   large components.
3. Search the lines in dense clusters exhaustively for cross-component pairs, so that no pair
   within the maximum distance is missed.

At a distance of 24 bits, the second stage compares 3-4% of a large tile's pairs if bits are
uniform, so part of its cost is still quadratic in the number of distinct lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bit_count,
    bool_and,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log,
    pmod,
    reverse,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tieout.llm.corpus import join_lookup, let, enrich_with_lookup
from tieout.llm.hamming import find_hamming_pairs, find_hamming_pairs_by_join
from tieout.llm.lines import (
    DOCUMENT_KEY_COLUMNS,
    document_key_exprs,
    split_lines,
    normalize_line,
    explode_lines,
    removed_lines,
    remove_lines,
)
from tieout.llm.linking import (
    SimilarityMatcher,
    find_linked_components,
    merge_linked_components,
)
from tieout.llm.neighbours import find_neighbour_subset
from tieout.operators.joins import get_parallelism
from tieout.scratch import materialize

# A word's weight is its byte length, capped at this value, so short, common words count for little.
_MAX_VOTE_WEIGHT = 8
# Each sum packs the vote counts of four bits into 16-bit lanes. The mask has each lane's low bit.
_LANE_BITS = 16
_LANE_LSB_MASK = 0x0001_0001_0001_0001
_GUARD_BIT = 14
# Keeps vote counts below the guard bit. Longer lines get one hash per segment of this many words.
_MAX_WORDS_PER_HASH = 2**_GUARD_BIT // _MAX_VOTE_WEIGHT - 1
# Number of words whose votes are pre-aggregated in one row, using 8-bit lanes. Much larger values
# make the generated code too long for the JVM to compile.
_WORDS_PER_VOTE_CHUNK = 4
_BYTE_LSB_MASK = 0x0101_0101_0101_0101
# Up to this many distinct words, one typo changes the word hash a lot, so trigrams are hashed too.
_SHORT_LINE_WORDS = 24

# Hashes are compared in tiles of up to roughly this size, with line lengths within this ratio.
# Two tiles are collected into one row, and a task holds several copies of that row on its heap.
_TILE_HASHES = 250_000
_TILE_LENGTH_RATIO = 1.18
# Target number of hashes per task, chosen so that large comparison groups rarely share a task.
_HASHES_PER_TASK = 50_000
# Components with more lines than this get dedicated tiles, which are not compared with each other.
_LARGE_FAMILY = 4_000
# A task can brute-force a comparison group of up to this many densely clustered hashes in seconds.
_SMALL_MEETING = 16_384
# Cheaper Levenshtein threshold to try first when several times as many edits are allowed.
_SMALL_EDIT_DISTANCE = 64
# Prefixes and suffixes are compared first, using this many characters per allowed edit.
_AFFIX_LENGTH_FACTOR = 1.8

_HASH_HALVES = ("high", "low")
_PAIR_COLUMNS = ("a", "b", "root_a", "root_b", "distance")
_LINE_KEY_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "line_no")


def drop_similar_lines(
    docs: DataFrame, min_similarity: float = 0.85, max_distance: int = 24
) -> DataFrame:
    """Keep one occurrence per connected component of similar lines, and add ``removed_lines``.

    The first occurrence by ``doc_id`` (nulls first) and position is kept, even within a single
    document. The others are removed from ``text`` and listed by zero-based line number. Lines with
    no letter or digit are always kept, null text stays null, and a text may end up empty. Rows with
    the same id and text are treated as one document and get the same result. Empty input returns
    an empty result.

    Lines with the same normalised words, identified by a 64-bit hash, always share a component, as
    do any two lines that meet both thresholds below. Edits spread over many words, or a typo in a
    very short line, can change a line's hashes by more than the default ``max_distance``.

    Args:
        min_similarity: minimum ``1 - edit_distance / longer_length`` of two normalised lines.
        max_distance: maximum Hamming distance between the 128-bit hashes of a candidate pair.
    """
    hashed_lines = materialize(simhash_lines(explode_lines(docs)))
    hashes = materialize(hashed_lines.drop(*_LINE_KEY_COLUMNS).distinct())
    occurrences = hashed_lines.where("not by_trigrams").select(
        *_LINE_KEY_COLUMNS, "node"
    )
    matcher = SimilarityMatcher(
        plausible=lambda a, b: _hamming_distance(a, b) <= max_distance,
        confirmed=lambda a, b: _meets_edit_similarity(a, b, min_similarity),
        texts_of=lambda nodes: _fetch_normalized_texts(docs, occurrences, nodes),
    )
    sketch = array("high", "low").alias("sketch")
    components = find_linked_components(
        hashes.select("node", _simhash_blocks().alias("buckets"), sketch), matcher
    )
    components = materialize(components)

    def find_cross_component_pairs(
        nodes: DataFrame, merged_components: DataFrame
    ) -> DataFrame:
        node_hashes = materialize(join_lookup(hashes, nodes, ["node"], "high"))
        return _close_pairs(
            node_hashes, merged_components, min_similarity, max_distance
        )

    candidate_pairs = _find_candidate_pairs(
        hashes, components, min_similarity, max_distance
    )
    components = merge_linked_components(
        components, candidate_pairs, find_cross_component_pairs, matcher
    )

    labelled_lines = join_lookup(
        occurrences, components, ["node"], "doc_id", "left"
    ).select(coalesce("root", "node").alias("root"), *_LINE_KEY_COLUMNS)
    first_occurrences = (
        labelled_lines.groupBy("root")
        .agg(
            F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"),
            count("*").alias("occurrences"),
        )
        .where("occurrences > 1")
    )
    repeated_lines = join_lookup(labelled_lines, first_occurrences, ["root"], "doc_id")
    lines_to_remove = repeated_lines.where(struct(*_LINE_KEY_COLUMNS) != col("first"))
    return remove_lines(
        docs, lines_to_remove.groupBy(*DOCUMENT_KEY_COLUMNS).agg(removed_lines())
    )


def simhash_lines(lines: DataFrame) -> DataFrame:
    """Compute the ``node`` id, normalised ``length`` and SimHashes of each line containing a word.

    ``node`` is a hash of the normalised line. Each SimHash bit is the weighted majority vote of
    that bit across the hashes of the line's distinct words. Rows flagged ``by_trigrams`` use
    distinct character trigrams as features instead.
    """
    normalized = lines.select(
        *_LINE_KEY_COLUMNS, explode(array(normalize_line(col("line")))).alias("words")
    )
    tokenized = normalized.where("words != ''").selectExpr(
        "*",
        "inline(array(struct(xxhash64(words), length(words), array_distinct(split(words, ' ')))))"
        " as (node, length, vocabulary)",
    )
    trigram_flags_sql = (
        f"if(size(vocabulary) <= {_SHORT_LINE_WORDS}, array(false, true), array(false))"
    )
    trigrams_sql = (
        "array_distinct(regexp_extract_all(' ' || words || ' ', '(?=(...))', 1))"
    )
    features_sql = (
        f"explode(array(if(by_trigrams, {trigrams_sql}, vocabulary))) as voters"
    )
    keys = (*_LINE_KEY_COLUMNS, "node", "length", "by_trigrams")
    features = tokenized.selectExpr(
        "*", f"explode({trigram_flags_sql}) as by_trigrams"
    ).selectExpr(*keys, features_sql)
    vote_sums = [
        expr(
            f"sum(shiftright({half}_{bit}, {shift}) & {0xFF * _LANE_LSB_MASK}) as {half}_{shift + bit}"
        )
        for half in _HASH_HALVES
        for shift in range(0, _LANE_BITS, 8)
        for bit in range(8)
    ]
    vote_totals = (
        _compute_partial_votes(features)
        .groupBy(*keys, "stretch")
        .agg(F.sum("weight").alias("all"), *vote_sums)
    )
    return vote_totals.selectExpr(*keys, *map(_majority_bits_sql, _HASH_HALVES))


def _compute_partial_votes(features: DataFrame) -> DataFrame:
    """Return the total ``weight`` and packed vote counts for each small chunk of features.

    The features in ``voters`` are split into segments (``stretch``), then into chunks. For example,
    each byte of ``high_3`` holds the vote count for bit 3 of that byte of the hash's high half.
    """
    offsets = range(_WORDS_PER_VOTE_CHUNK)

    def build_vote_sum_sql(half: str, bit: int) -> str:
        weighted_bits = (
            f"(shiftright({half}_of_{n}, {bit}) & {_BYTE_LSB_MASK}) * weight_{n}"
            for n in offsets
        )
        return f"{' + '.join(weighted_bits)} as {half}_{bit}"

    segment_starts_sql = f"sequence(0, size(voters) - 1, {_MAX_WORDS_PER_HASH})"
    return (
        features.selectExpr(
            "*", f"posexplode({segment_starts_sql}) as (stretch, start)"
        )
        .selectExpr("*", f"least(start + {_MAX_WORDS_PER_HASH}, size(voters)) as stop")
        .selectExpr(
            "*", f"explode(sequence(start, stop - 1, {_WORDS_PER_VOTE_CHUNK})) as place"
        )
        # Pad the last chunk with empty strings, which have zero weight.
        .selectExpr(
            "*",
            *(
                f"if(place + {n} < stop, voters[place + {n}], '') as word_{n}"
                for n in offsets
            ),
        )
        .selectExpr(
            "*",
            *(
                f"least(octet_length(word_{n}), {_MAX_VOTE_WEIGHT}L) as weight_{n}"
                for n in offsets
            ),
            *(f"xxhash64(word_{n}) as high_of_{n}" for n in offsets),
            *(f"xxhash64(1, word_{n}) as low_of_{n}" for n in offsets),
        )
        .selectExpr(
            *features.drop("voters").columns,
            "stretch",
            f"{' + '.join(f'weight_{n}' for n in offsets)} as weight",
            *(
                build_vote_sum_sql(half, bit)
                for half in _HASH_HALVES
                for bit in range(8)
            ),
        )
    )


def _majority_bits_sql(half: str) -> str:
    """Build SQL for one half of the SimHash, setting each bit that has a strict weighted majority."""
    # Each lane has its guard bit set. Subtracting a vote count clears it only for a majority.
    threshold_sql = f"(({2**_GUARD_BIT} + shiftright(`all`, 1)) * {_LANE_LSB_MASK})"
    majority_bits = (
        f"shiftleft(~shiftright({threshold_sql} - {half}_{shift}, {_GUARD_BIT}) & {_LANE_LSB_MASK}, {shift})"
        for shift in range(_LANE_BITS)
    )
    return f"{' | '.join(majority_bits)} as {half}"


def _simhash_blocks() -> Column:
    """Split a SimHash into four 32-bit blocks, each tagged with its position."""
    blocks = [
        shiftrightunsigned(half, shift) for half in _HASH_HALVES for shift in (32, 0)
    ]
    return array(
        *(block.bitwiseAND(0xFFFF_FFFF) + (n << 32) for n, block in enumerate(blocks))
    )


def _hamming_distance(a: Column, b: Column) -> Column:
    return bit_count(a[0].bitwiseXOR(b[0])) + bit_count(a[1].bitwiseXOR(b[1]))


def _find_candidate_pairs(
    hashes: DataFrame, components: DataFrame, min_similarity: float, max_distance: int
) -> DataFrame:
    """Return the same pairs as ``_close_pairs``, omitting some between nodes in dense clusters.

    Those nodes are flagged by being paired with themselves.
    """
    hash_pairs = find_neighbour_subset(
        _build_comparison_groups(hashes, components, min_similarity),
        max_distance,
        "item.root",
    )
    return _expand_to_node_pairs(hash_pairs, min_similarity)


def _close_pairs(
    hashes: DataFrame, components: DataFrame, min_similarity: float, max_distance: int
) -> DataFrame:
    """Return all cross-component node pairs with close hashes and compatible lengths."""
    comparison_groups = _build_comparison_groups(hashes, components, min_similarity)
    is_small = col("seated") <= _SMALL_MEETING
    small_group_pairs = find_hamming_pairs_by_join(
        comparison_groups.where(is_small), max_distance, "item.root"
    )
    large_group_pairs = find_hamming_pairs(
        comparison_groups.where(~is_small), max_distance, "item.root"
    )
    return _expand_to_node_pairs(
        small_group_pairs.union(large_group_pairs), min_similarity
    ).distinct()


def _expand_to_node_pairs(hash_pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Flatten ``host``/``guest`` pairs to node pairs, dropping those with incompatible lengths."""
    return (
        hash_pairs.withColumn("longer", greatest("host.length", "guest.length"))
        .where(
            least("host.length", "guest.length")
            >= _min_match_length("longer", min_similarity)
        )
        .select("host.node", "guest.node", "host.root", "guest.root", "distance")
        .toDF(*_PAIR_COLUMNS)
    )


def _build_comparison_groups(
    hashes: DataFrame, components: DataFrame, min_similarity: float
) -> DataFrame:
    """Replicate hashes into comparison groups, partitioned by group id (``meeting``).

    Each pair of tiles with compatible lengths is compared once. A task holds two tiles at a time.
    """
    tiled_hashes = _assign_tiles(hashes, components)
    assignments = materialize(_assign_tiles_to_groups(tiled_hashes, min_similarity))
    total_rows = assignments.agg(F.sum("size")).first()[0] or 0
    item = struct("length", "node", coalesce("root", "node").alias("root"))
    return (
        tiled_hashes.join(broadcast(assignments), "tile")
        .select(
            "meeting",
            "seated",
            "has_guests",
            "is_host",
            item.alias("item"),
            *_HASH_HALVES,
        )
        .repartition(
            max(get_parallelism(hashes.sparkSession), total_rows // _HASHES_PER_TASK),
            "meeting",
        )
    )


def _assign_tiles(hashes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each hash's ``tile``, component ``root`` and, for large components, ``family`` id.

    Length bands with many hashes are split into several tiles. Two tiles from adjacent bands share
    a ``couple`` id.
    """
    component_sizes = components.groupBy(col("root").alias("family")).count()
    large_components = broadcast(
        component_sizes.where(col("count") > _LARGE_FAMILY).select("family")
    )
    banded = (
        join_lookup(hashes, components, ["node"], "high", "left")
        .join(large_components, expr("coalesce(root, node) = family"), "left")
        .withColumn("band", floor(log(_TILE_LENGTH_RATIO, "length")))
    )
    band_keys = ["by_trigrams", "band", "family"]
    shard = pmod("node", ceil(col("count") / _TILE_HASHES))
    with_band_counts = join_lookup(
        banded, banded.groupBy(*band_keys).count(), band_keys, "node"
    )
    tile_pair_id = xxhash64("by_trigrams", shiftright("band", 1), "family", shard)
    tiled = with_band_counts.withColumns(
        {"tile": xxhash64(*band_keys, shard), "couple": tile_pair_id}
    )
    return materialize(tiled.drop("band", "count"))


def _assign_tiles_to_groups(
    tiled_hashes: DataFrame, min_similarity: float
) -> DataFrame:
    """Return one row per ``tile`` and comparison group (``meeting``), with the tile's ``size``.

    The larger tile of a group is the build side (``is_host``). Tiles with the same ``couple`` id
    are both on the build side of one group, so neither needs a separate self-comparison group.
    """
    group_window = Window.partitionBy("meeting")
    tiles = (
        tiled_hashes.groupBy("by_trigrams", "family", "couple", "tile")
        .agg(
            *map(
                expr,
                ["count(*) as size", "min(length) as least", "max(length) as longest"],
            )
        )
        .withColumn("reach", _min_match_length("least", min_similarity))
    )
    return (
        tiles.alias("a")
        .join(tiles.alias("b"), "by_trigrams")
        .where(
            "(a.size, a.tile) >= (b.size, b.tile) and (a.family = b.family) is not true"
        )
        .where("a.reach <= b.longest and b.reach <= a.longest")
        .selectExpr(
            "if(a.couple = b.couple, a.couple, xxhash64(a.tile, b.tile)) as meeting",
            "stack(2, a.tile, a.size, true, b.tile, b.size, a.couple = b.couple)"
            " as (tile, size, is_host)",
        )
        .distinct()
        .withColumn("seated", F.sum("size").over(group_window))
        .withColumn("has_guests", ~bool_and("is_host").over(group_window))
    )


def _min_match_length(length_col: str, min_similarity: float) -> Column:
    return col(length_col) - _max_allowed_edits(col(length_col), min_similarity)


def _max_allowed_edits(length: Column, min_similarity: float) -> Column:
    max_edit_ratio = 1 - lit(min_similarity).cast("decimal(7,6)")
    return floor(length * max_edit_ratio).cast("int")


def _meets_edit_similarity(a: Column, b: Column, min_similarity: float) -> Column:
    max_edits = _max_allowed_edits(greatest(F.length(a), F.length(b)), min_similarity)

    def check_edit_distance(parts: Column) -> Column:
        left, right = parts[0], parts[1]
        is_near = (max_edits > 4 * _SMALL_EDIT_DISTANCE) & _within_edit_distance(
            left, right, lit(_SMALL_EDIT_DISTANCE)
        )
        return is_near | (
            _affixes_within_edit_distance(left, right, max_edits)
            & _within_edit_distance(left, right, max_edits)
        )

    # A word-by-word alignment gives a cheap upper bound. The exact edit distance is quadratic in
    # the length, so compute it only on the parts that differ.
    def compare_words(words: Column) -> Column:
        is_within_bound = _edit_distance_upper_bound(words.old, words.new) <= max_edits
        return is_within_bound | let(
            _strip_common_affixes(words.old, words.new), check_edit_distance
        )

    words = struct(split(a, " ").alias("old"), split(b, " ").alias("new"))
    return when(F.abs(F.length(a) - F.length(b)) > max_edits, False).otherwise(
        let(words, compare_words)
    )


def _within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    return call_function("levenshtein", left, right, max_edits) >= 0


def _affixes_within_edit_distance(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Prefilter on prefixes and suffixes, cheaply rejecting most shifted excerpts.

    All pairs within ``max_edits`` pass, because trimming the same number of characters from the
    same end of two strings never increases their edit distance.
    """
    trim_length = greatest(F.length(left), F.length(right)) - (
        max_edits * _AFFIX_LENGTH_FACTOR
    ).cast("int")
    prefixes_match, suffixes_match = (
        _within_edit_distance(
            affix(left, F.length(left) - trim_length),
            affix(right, F.length(right) - trim_length),
            max_edits,
        )
        for affix in (F.left, F.right)
    )
    return (trim_length <= max_edits) | (prefixes_match & suffixes_match)


def _strip_common_affixes(old: Column, new: Column) -> Column:
    """Strip the common prefix and suffix of two word arrays.

    Returns two strings with the same edit distance as the original lines.
    """

    def common_prefix_length(left: Column, right: Column) -> Column:
        matches = array_append(
            zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False
        )
        return (array_position(matches, False) - 1).cast("int")

    def strip_affixes(words: Column, lengths: Column) -> Column:
        num_stripped = least(lengths[0] + lengths[1], size(old), size(new))
        # Keep each word's trailing space, which counts as an extra edit if the other side is empty.
        remaining = array_append(
            F.slice(words, lengths[0] + 1, size(words) - num_stripped), ""
        )
        return array_join(remaining, " ")

    affix_lengths = array(
        common_prefix_length(old, new), common_prefix_length(reverse(old), reverse(new))
    )
    return let(
        affix_lengths,
        lambda lengths: array(strip_affixes(old, lengths), strip_affixes(new, lengths)),
    )


def _edit_distance_upper_bound(old: Column, new: Column) -> Column:
    """Compute an upper bound on the edit distance in one greedy pass over two word arrays.

    On a mismatch, a one-word lookahead chooses between substitution, insertion and deletion.
    """

    def make_state(position: Column, edits: Column) -> Column:
        return struct(position.alias("place"), edits.alias("edits"))

    def align_word(state: Column, index: Column) -> Column:
        old_word = old[index]
        next_old_word = get(old, index + 1)
        new_word = get(new, state.place)
        next_new_word = get(new, state.place + 1)
        substitution = make_state(
            state.place + 1, state.edits + levenshtein(old_word, new_word)
        )
        insertion = make_state(state.place + 2, state.edits + F.length(new_word) + 1)
        deletion = make_state(state.place, state.edits + F.length(old_word) + 1)
        return (
            when(old_word == new_word, make_state(state.place + 1, state.edits))
            .when(new_word.isNull(), deletion)
            .when(next_old_word.eqNullSafe(next_new_word), substitution)
            .when(old_word == next_new_word, insertion)
            .when(next_old_word == new_word, deletion)
            .otherwise(substitution)
        )

    def add_trailing_insertions(state: Column) -> Column:
        remaining = F.slice(new, state.place + 1, size(new))
        return aggregate(
            remaining, state.edits, lambda edits, word: edits + F.length(word) + 1
        )

    indices = sequence(lit(0), size(old) - 1)
    return aggregate(
        indices, make_state(lit(0), lit(0)), align_word, add_trailing_insertions
    )


def _fetch_normalized_texts(
    docs: DataFrame, occurrences: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Fetch the normalised ``text`` of each ``node`` from one of the documents that contain it."""
    line_refs_by_doc = (
        join_lookup(occurrences, nodes, ["node"], "doc_id")
        .groupBy("node")
        .agg(F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"))
        .groupBy("first.doc_id", "first.text_hash")
        .agg(collect_list(struct("node", "first.line_no")).alias("wanted"))
    )

    def extract_lines(lines: Column) -> Column:
        def extract_line(line_ref: Column) -> Column:
            text = normalize_line(lines[line_ref.line_no])
            return struct(line_ref.node.alias("node"), text.alias("text"))

        return transform("wanted", extract_line)

    source_docs = enrich_with_lookup(
        docs.select("doc_id", "text"), line_refs_by_doc, "inner", **document_key_exprs()
    )
    return source_docs.select(
        inline(let(split_lines("text"), extract_lines))
    ).distinct()
