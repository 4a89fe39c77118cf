"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as a set of lowercased words. With words ordered by ascending frequency, two lines that meet
the similarity threshold must share a word in their prefixes (prefix filtering; Xiao et al., 2008). Candidate pairs are
pruned by length, position and bitmap filters, which have no false negatives, and then verified on their word sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import line_screen, line_screen_numpy
from tallyhouse.llm.line_screen import LINE, passes_filters, word_set
from tallyhouse.llm.steps import StepMaterializer, cached
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.sources.scratch import observe_metrics

_MAX_LINES_PER_DOC = 1 << 31
_FIRST_PARTNERS, _PARTNER_GROWTH = 8, 32
_OTHER_LINE_KEY = ["other_doc_id", "other_line_no"]


def dedup_lines(
    docs: DataFrame, threshold_pct: int = 80, *, use_numpy: bool = False
) -> DataFrame:
    """Remove from each ``text`` the lines whose Jaccard similarity to any earlier line is at least ``threshold_pct``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number; an earlier line counts even if it is
    itself removed. All rows and columns are preserved. ``removed_lines`` lists the zero-based numbers of the removed
    lines and replaces any existing column of that name.

    Blank lines are kept, null text stays null, and text with all lines removed becomes empty. Rows with a null id are
    unchanged and excluded from matching. Duplicate rows count as one document and all get the same result. Empty input
    gives empty output.

    By default only built-in Spark expressions are used. ``use_numpy`` screens the lines in numpy instead, which gives
    the same result with less CPU time but requires Python on the executors.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    backend = line_screen_numpy if use_numpy else line_screen
    with StepMaterializer(docs.sparkSession) as materializer:
        with cached(backend.hashed_lines(texts)) as hashed:
            lines = materializer.keep(
                _get_first_occurrences(
                    backend.described_lines(hashed, threshold_pct, materializer)
                )
            )
        candidate_postings = materializer.keep(
            backend.suspect_postings(lines, threshold_pct)
        )
        for duplicates in _find_near_duplicate_lines(
            candidate_postings,
            materializer.keep(_lookup_line_texts(candidate_postings, texts)),
            threshold_pct,
            materializer,
        ):
            lines = lines.join(duplicates, LINE, "left_anti")
        return _apply_line_masks(
            docs, StepMaterializer(docs.sparkSession).keep(_build_line_masks(lines))
        )


def _get_first_occurrences(line_features: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct line.

    The (doc_id, line_no) pair is encoded as one number, since taking the minimum of a struct would require a sort.
    """
    doc_offset = F.col("doc_id").cast("decimal(19)") * _MAX_LINES_PER_DOC
    agg_exprs = [
        F.min("doc_id").alias("doc_id"),
        F.min(doc_offset + F.col("line_no")).alias("position"),
    ]
    first_occurrences = line_features.groupBy(
        "digest", "size", "low_bits", "high_bits", "prefix"
    ).agg(*agg_exprs)
    return first_occurrences.withColumn(
        "line_no", (F.col("position") - doc_offset).cast("int")
    ).drop("digest", "position")


def _lookup_line_texts(lines: DataFrame, texts: DataFrame) -> DataFrame:
    line_numbers = lines.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("numbers")
    )
    joined = texts.join(_hint_shuffle_hash(line_numbers), "doc_id")
    exploded = joined.withColumn("lines", F.split("text", "\n")).withColumn(
        "line_no", F.explode("numbers")
    )
    return exploded.select(*LINE, F.get("lines", "line_no").alias("line"))


def _find_near_duplicate_lines(
    candidate_postings: DataFrame,
    lines: DataFrame,
    threshold_pct: int,
    materializer: StepMaterializer,
) -> list[DataFrame]:
    """Return the lines that match an earlier line, as one DataFrame per verification round.

    One match is enough, so each line is first compared with a few entries from each word's posting list. Only unmatched
    lines continue to larger rounds, until the lists are exhausted. A large cluster of near-duplicates therefore costs
    only a few comparisons per line.
    """
    posting_counts, observation = observe_metrics(
        candidate_postings.groupBy("rank").count(), most=F.max("count")
    )
    with_counts = lookup_join(
        candidate_postings, materializer.keep(posting_counts), ["rank"]
    )
    postings = unmatched = materializer.keep(
        with_counts.withColumn("turn", F.pmod(F.xxhash64("rank", *LINE), "count"))
    )
    is_later = F.expr(
        "doc_id > other_doc_id OR doc_id = other_doc_id AND line_no > other_line_no"
    )

    matches, round_start = [], 0
    while round_start < (observation.get["most"] or 0):
        round_end = max(round_start * _PARTNER_GROWTH, _FIRST_PARTNERS)
        other_postings = _add_other_prefix(
            postings.where(F.col("turn").between(round_start, round_end - 1)),
            but="rank",
        )
        joined = many_to_many_join(
            unmatched.where(F.col("count") > round_start), other_postings, ["rank"]
        )
        candidates = joined.where(passes_filters(threshold_pct) & is_later).select(
            *LINE, *_OTHER_LINE_KEY
        )
        pairs, pair_count = materializer.keep_counted(candidates.distinct())
        if pair_count:
            matches.append(
                materializer.keep(_verify_candidate_pairs(pairs, lines, threshold_pct))
            )
            unmatched = unmatched.join(matches[-1], LINE, "left_anti")
        round_start = round_end
    return matches


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the lines whose exact Jaccard similarity to at least one paired candidate meets the threshold."""
    with_texts = lookup_join(
        lookup_join(pairs, lines, LINE),
        _add_other_prefix(lines),
        _OTHER_LINE_KEY,
        keys_like=pairs,
    )
    words = word_set(F.col("line")).alias("words")
    other_words = word_set(F.col("other_line")).alias("other_words")
    overlap_sql = "size(array_intersect(words, other_words))"
    is_similar = F.expr(
        f"{overlap_sql} * {100 + threshold_pct}L >= (size(words) + size(other_words)) * {threshold_pct}L"
    )
    match_flags = (
        with_texts.select(*LINE, words, other_words)
        .groupBy(*LINE)
        .agg(F.bool_or(is_similar).alias("matches"))
    )
    return match_flags.where("matches").drop("matches")


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid a sort. Per-document tables grow with the corpus, so are never broadcast."""
    return df.hint("shuffle_hash")


def _add_other_prefix(df: DataFrame, but: str | None = None) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != but}
    )


def _build_line_masks(lines: DataFrame) -> DataFrame:
    """Build a per-document map from each block of 64 line numbers to a bitmask of the lines present."""
    by_block = lines.groupBy("doc_id", F.shiftright("line_no", 6).alias("run"))
    masks = by_block.agg(F.expr("bit_or(shiftleft(1L, line_no)) AS bits")).groupBy(
        "doc_id"
    )
    return masks.agg(
        F.map_from_entries(F.collect_list(F.struct("run", "bits"))).alias("masks")
    )


def _apply_line_masks(docs: DataFrame, masks: DataFrame) -> DataFrame:
    """Keep only the lines that are blank or set in the document's bitmasks."""
    with_masks = docs.select(F.struct("*").alias("row")).join(
        _hint_shuffle_hash(masks), F.expr("row.doc_id = doc_id"), "left"
    )
    with_lines = with_masks.withColumn("lines", F.split("row.text", "\n"))
    is_removed_sql = r"getbit(coalesce(masks[i >> 6], 0L), i & 63) = 0 AND row.doc_id IS NOT NULL AND lines[i] RLIKE '\\S'"
    with_removed = with_lines.withColumn(
        "removed",
        F.expr(
            f"coalesce(filter(sequence(0, size(lines) - 1), i -> {is_removed_sql}), array())"
        ),
    )
    deduped_text = F.expr(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\n')"
    )
    row = (
        F.col("row")
        .withField("text", deduped_text)
        .withField("removed_lines", F.col("removed"))
    )
    return with_removed.select(row.alias("row")).select("row.*")
