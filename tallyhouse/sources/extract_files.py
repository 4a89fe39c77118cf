"""Read extract files of any size into the numbered lines that the loaders expect."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions import encodings
from tallyhouse.functions.delimited import ends_inside_quotes
from tallyhouse.functions.encodings import SNIFFED_BYTES, UTF_8
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.ordered import before, cumulative_frame
from tallyhouse.schemas import EXTRACT_LINES
from tallyhouse.sources.scratch import materialize, observe_metrics

# A block is an input split: the part of a file that one task reads.
_BLOCK_KEYS = ["file_no", "block"]


def read_extract_lines(
    spark: SparkSession,
    path: str,
    table_name: str,
    separator: str = ";",
    encoding: str | None = None,
) -> DataFrame:
    """Read a table's files as one row per record, numbered by starting line. Quoted line breaks are preserved.

    Files are numbered by modification time and then by name. Unless ``encoding`` is given, a file is read as UTF-16 if
    it has a UTF-16 byte-order mark, as UTF-8 if its first 10 KiB are valid UTF-8, and as Windows-1251 otherwise.
    """
    files_df = _describe_files(_read_raw_lines(spark, path, UTF_8), encoding)
    charsets = files_df.agg(F.collect_set("encoding")).first()[0] or [UTF_8]
    newline_encodings = {
        charset: encodings.resolve_unicode_encoding(charset) or UTF_8
        for charset in charsets
    }

    def read_with_encoding(newline_encoding: str) -> DataFrame:
        matches_encoding = F.col("encoding").isin(
            [
                charset
                for charset in charsets
                if newline_encodings[charset] == newline_encoding
            ]
        )
        return lookup_join(
            _read_raw_lines(spark, path, newline_encoding),
            files_df.where(matches_encoding),
            ["file_path"],
        )

    line_text = encodings.decode(F.col("content"), F.col("encoding"), charsets).alias(
        "line_text"
    )
    decoded_df = union_all(
        map(read_with_encoding, set(newline_encodings.values()))
    ).select(*_BLOCK_KEYS, "ordinal", line_text)
    decoded_df, observation = observe_metrics(
        decoded_df,
        unclosed=F.count_if(ends_inside_quotes(F.col("line_text"), separator)),
    )
    lines_df = _number_lines(materialize(decoded_df))
    records_df = (
        _join_quoted_lines(lines_df, separator)
        if observation.get["unclosed"]
        else lines_df
    )
    output_columns = {
        "table_name": F.lit(table_name),
        "line_text": F.regexp_replace("line_text", r"\r\z", ""),
    }
    return EXTRACT_LINES.conform(records_df.withColumns(output_columns))


def _read_raw_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    return (
        spark.read.option("encoding", encoding)
        .text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_modification_time AS modified_at",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS ordinal",
            "CAST(value AS BINARY) AS content",
        )
    )


def _describe_files(raw_df: DataFrame, encoding_override: str | None) -> DataFrame:
    """Return each file's number and encoding. Without a BOM, detection uses only the first non-UTF-8 line and its offset."""
    sample_df = raw_df.where(F.col("block") < SNIFFED_BYTES)
    position = F.struct("block", "ordinal")
    is_invalid_utf8 = ~F.is_valid_utf8(F.col("content").cast("string"))
    first_invalid_line = F.min(
        F.when(is_invalid_utf8, F.struct(position.alias("place"), "content"))
    ).alias("first_bad")
    bom_encoding = F.min_by(
        encodings.detect_bom_encoding(F.col("content")), position
    ).alias("mark")
    tiebreaker = F.row_number().over(
        Window.partitionBy("modified_at").orderBy("file_path")
    )
    file_no = F.unix_millis("modified_at") * 1_000_000 + tiebreaker
    files_df = materialize(
        sample_df.groupBy("file_path", "modified_at")
        .agg(bom_encoding, first_invalid_line)
        .withColumn("file_no", file_no)
    )
    if encoding_override:
        return files_df.select(
            "file_path", "file_no", F.lit(encoding_override).alias("encoding")
        )

    invalid_positions_df = files_df.where(
        "mark IS NULL AND first_bad IS NOT NULL"
    ).select("file_path", "first_bad.place")
    valid_prefix_df = lookup_join(sample_df, invalid_positions_df, ["file_path"]).where(
        position < F.col("place")
    )
    prefix_lengths_df = valid_prefix_df.groupBy("file_path").agg(
        F.sum(F.length("content") + 1).alias("sound_bytes")
    )
    # Pad with spaces in place of the valid prefix so the first invalid line keeps its byte offset.
    sample_bytes = F.expr(
        f"binary(space(int(least(nvl(sound_bytes, 0), {SNIFFED_BYTES})))) || first_bad.content || X'0A'"
    )
    detected_encoding = F.when(F.isnull("first_bad"), UTF_8).otherwise(
        encodings.detect_encoding(sample_bytes)
    )
    metadata_df = files_df.join(prefix_lengths_df, "file_path", "left").withColumn(
        "encoding", F.coalesce("mark", detected_encoding)
    )
    return materialize(metadata_df.select("file_path", "file_no", "encoding"))


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no``. Ordinals are consecutive within a block, so only per-block counts are shuffled."""
    preceding_line_count = F.sum("lines").over(before(_block_order_window()))
    offset = (
        F.coalesce(preceding_line_count, F.lit(0)) - F.col("first_ordinal") + 1
    ).alias("shift")
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        F.count("*").alias("lines"), F.min("ordinal").alias("first_ordinal")
    )
    with_offset_df = lookup_join(
        lines_df,
        materialize_unless_small(blocks_df.select(*_BLOCK_KEYS, offset)),
        _BLOCK_KEYS,
    )
    return with_offset_df.withColumn("line_no", F.col("ordinal") + F.col("shift"))


def _join_quoted_lines(lines_df: DataFrame, separator: str) -> DataFrame:
    """Reassemble multiline records by concatenating each line that ends inside quotes with the next.

    A block may start inside or outside quotes, so its quote state is computed for both cases. Only the per-block
    summaries are then scanned in order within each file, to resolve each block's initial state and the last line
    before it that ended a record.
    """
    text_by_state = {
        "if_outside": F.col("line_text"),
        "if_inside": F.concat(F.lit('"'), "line_text"),
    }
    line_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    transitions_df = lines_df.withColumns(
        {
            state: ends_inside_quotes(text, separator)
            for state, text in text_by_state.items()
        }
    )
    last_record_ends = {
        state: F.max(F.when(~F.col(state), F.col("line_no"))) for state in text_by_state
    }
    previous_record_ends = {
        f"closed_{state}": line_no.over(before(line_window))
        for state, line_no in last_record_ends.items()
    }
    line_states_df = materialize(
        _accumulate_quote_state(transitions_df, line_window).withColumns(
            previous_record_ends
        )
    )

    final_states = [F.max_by(state, "line_no").alias(state) for state in text_by_state]
    blocks_df = line_states_df.groupBy(*_BLOCK_KEYS).agg(
        *final_states,
        *(
            line_no.alias(f"closed_{state}")
            for state, line_no in last_record_ends.items()
        ),
    )
    record_end = F.expr("IF(begins_inside, closed_if_inside, closed_if_outside)")
    initial_states_df = (
        _accumulate_quote_state(blocks_df, _block_order_window())
        .withColumn(
            "begins_inside",
            F.lag("if_outside", default=False).over(_block_order_window()),
        )
        .select(
            *_BLOCK_KEYS,
            "begins_inside",
            F.max(record_end)
            .over(before(_block_order_window()))
            .alias("closed_before"),
        )
    )
    record_start = (F.coalesce(record_end, "closed_before", F.lit(0)) + 1).alias(
        "line_no"
    )
    fragments_df = lookup_join(
        line_states_df, materialize_unless_small(initial_states_df), _BLOCK_KEYS
    )
    fragments_df = fragments_df.select(
        "file_no", record_start, F.struct("line_no", "line_text").alias("part")
    )
    record_text = F.array_join(F.sort_array(F.collect_list("part"))["line_text"], "\n")
    return fragments_df.groupBy("file_no", "line_no").agg(
        record_text.alias("line_text")
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace per-row quote state transitions with the cumulative state over ``window``.

    ``if_outside`` and ``if_inside`` indicate whether a row ends inside quotes for each initial state. A transition
    resets the state if the two are equal; otherwise it preserves or flips the state.
    """
    is_flipped = (
        F.count_if(F.col("if_outside") & ~F.col("if_inside")).over(
            cumulative_frame(window)
        )
        % 2
        == 1
    )
    reset_state = F.when(
        F.col("if_outside") == F.col("if_inside"),
        F.col("if_outside") != F.col("is_flipped"),
    )

    def compute_state(initial_state: bool) -> Column:
        return F.coalesce(
            F.last(reset_state, ignorenulls=True).over(cumulative_frame(window)),
            F.lit(initial_state),
        ) != F.col("is_flipped")

    states = {"if_outside": compute_state(False), "if_inside": compute_state(True)}
    return (
        transitions_df.withColumn("is_flipped", is_flipped)
        .withColumns(states)
        .drop("is_flipped")
    )


def _block_order_window() -> WindowSpec:
    return Window.partitionBy("file_no").orderBy("block")
