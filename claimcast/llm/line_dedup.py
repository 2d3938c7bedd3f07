"""Removal of repeated runs of lines, found by winnowing over line hashes. SQL functions only.

A run of consecutive lines is *long* if it has ``min_lines`` lines or ``min_chars`` characters. A line
is deleted when it lies in a long run that also starts at an earlier place, in order of
document id and line number. The first occurrence of every line therefore stays.

1. From every line starts a window, the shortest long run there. Its smallest line hash is a
   fingerprint, so all copies of a long run share one at the same place in the run (Schleimer,
   Wilkerson and Aiken, "Winnowing", 2003).
2. Positions are joined on the fingerprints that occur more than once.
3. Those positions are extended to the left and to the right. Extending every two of them against
   each other would be quadratic, and extending against the first alone would miss runs, so all
   grow at once and those whose extensions hash alike still match.
4. Each match but the earliest is deleted. Overlapping matches add up to the whole repeated run.

Boilerplate is often one short line. Given ``min_documents``, a line that so many documents hold is
a long run by itself, however short; these lines are found by an exact count over all documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimcast.llm.frames import (
    document_key,
    array_indices,
    let,
    pack_row,
    hint_shuffle_hash,
    aggregate_for_skew_join,
    unpack_row,
)
from claimcast.workspace import Scratch, materialize

# Two documents may share a short line by chance; from this many on it is taken for boilerplate.
MIN_BOILERPLATE_DOCUMENTS = 3

_WHITESPACE_CHARS = " \t\r"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_documents: int | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with its ``text`` cleaned and ``removed_lines`` (numbered from 0).

    Lines end at line feeds and are compared without outer blanks. Blank lines neither count towards
    a run nor break one, and go only from inside a deleted run. A null text stays null and a text that
    is repeated in full becomes empty. A null id sorts first. Rows that repeat both id and text are
    one document and share its result. Other columns pass through.
    """
    if (
        min_lines < 1
        or min_chars < 1
        or (min_documents is not None and min_documents < 1)
    ):
        raise ValueError("min_lines, min_chars and min_documents must be at least 1.")
    runs = _LineRunExpressions(min_lines, min_chars)
    document = document_key("text")
    with Scratch() as scratch:
        outlines = scratch.store(
            docs.select(
                document.alias("document"),
                _extract_line_metadata(col("text")).alias("lines"),
            )
        )
        matches = scratch.store(
            _extend_matches(
                _find_duplicate_fingerprints(outlines, runs), outlines, runs
            )
        )
        later = _find_duplicate_lines(matches)
        if min_documents is not None:
            later = later.unionByName(
                _find_duplicate_boilerplate(outlines, min_chars, min_documents)
            )
        deletions = materialize(
            later.groupBy("document").agg(
                sort_array(collect_set("number")).alias("removed")
            )
        )
    joined = pack_row(docs, document=document).join(
        hint_shuffle_hash(deletions), "document", "left"
    )
    text = col("row.text")
    removed = col("removed")
    return unpack_row(
        joined,
        text=when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        removed_lines=coalesce(removed, array().cast("array<int>")),
    )


class _LineRunExpressions:
    """Expressions about the runs in an array of lines."""

    def __init__(self, min_lines: int, min_chars: int):
        self._min_lines = min_lines
        self._min_chars = min_chars
        # Longer runs are unions of those of this length; it takes two lines to span a blank one.
        self._longest = max(min_lines, 2)

    def fingerprint_places(self, lines: Column) -> Column:
        """The indexes of the lines that hold the leftmost smallest hash of some window."""

        def selected(start: Column) -> Column:
            window = coalesce(*self._long_runs(lines, start, shortest=1))
            return (
                start
                + let(
                    window["hash"],
                    lambda hashes: array_position(hashes, array_min(hashes)),
                )
                - 1
            )

        return array_distinct(
            array_compact(transform(array_indices(lines), selected))
        ).cast("array<int>")

    def extensions(self, lines: Column, place: Column) -> Column:
        """The long runs that the line at index ``place`` can be extended to."""
        runs = [
            when(place >= left, run)
            for left in range(self._longest)
            for run in self._long_runs(lines, place - left, shortest=left + 1)
        ]
        return array_compact(array(*runs))

    def _long_runs(self, lines: Column, start: Column, shortest: int) -> list[Column]:
        """For each length from ``shortest`` on, the run at ``start`` if it fits and is long, else null."""
        runs, chars = [], lit(0)
        for length in range(1, self._longest + 1):
            chars += get(lines, start + (length - 1))["chars"]
            if length >= shortest:
                enough = 0 if length >= self._min_lines else self._min_chars
                runs.append(when(chars >= enough, F.slice(lines, start + 1, length)))
        return runs


def _extract_line_metadata(text: Column) -> Column:
    """The ``number``, ``hash`` and ``chars`` of each line that is not blank."""
    trimmed = transform(
        split(text, "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    described = transform(
        trimmed,
        lambda line, number: struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        ),
    )
    return F.filter(described, lambda line: line["chars"] > 0)


def _find_duplicate_fingerprints(
    outlines: DataFrame, runs: _LineRunExpressions
) -> DataFrame:
    """Per document, the ``places`` of its fingerprints that also occur elsewhere."""
    lines = col("lines")
    chosen = transform(
        runs.fingerprint_places(lines),
        lambda place: struct(
            place.alias("place"), lines[place]["hash"].alias("fingerprint")
        ),
    )
    positions = outlines.select("document", inline(chosen))
    repeated = aggregate_for_skew_join(
        positions, "fingerprint", count("*").alias("n")
    ).filter(col("n") > 1)
    return (
        positions.join(repeated, "fingerprint")
        .groupBy("document")
        .agg(collect_set("place").alias("places"))
    )


def _extend_matches(
    repeated: DataFrame, outlines: DataFrame, runs: _LineRunExpressions
) -> DataFrame:
    """One row per extension of a repeated fingerprint: its ``content`` and its first and last line."""

    def described(run: Column) -> Column:
        return struct(
            struct(xxhash64(run["hash"]), xxhash64(run["chars"])).alias("content"),
            run[0]["number"].alias("first"),
            element_at(run, -1)["number"].alias("last"),
        )

    grown = transform(
        "places",
        lambda place: transform(runs.extensions(col("lines"), place), described),
    )
    return outlines.join(repeated, "document").select(
        "document", inline(flatten(grown))
    )


def _find_duplicate_lines(matches: DataFrame) -> DataFrame:
    """The ``document`` and ``number`` of the lines in matches that are not the earliest."""
    position = struct("document", "first")
    earliest = aggregate_for_skew_join(
        matches, "content", F.min(position).alias("earliest")
    )
    later = matches.join(earliest, "content").filter(position > col("earliest"))
    return later.select("document", explode(sequence("first", "last")).alias("number"))


def _find_duplicate_boilerplate(
    outlines: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """The same for all but the earliest copy of each short line that ``min_documents`` documents hold."""
    short = outlines.select("document", inline("lines")).filter(
        col("chars") < min_chars
    )
    lines = short.select("document", "number", struct("hash", "chars").alias("content"))
    position = struct("document", "number")
    holders = lines.groupBy("content", "document").agg(F.min("number").alias("number"))
    counted = aggregate_for_skew_join(
        holders, "content", count("*").alias("n"), F.min(position).alias("earliest")
    )
    common = counted.filter(col("n") >= min_documents)
    return (
        lines.join(common, "content")
        .filter(position > col("earliest"))
        .select("document", "number")
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def rest(lines: Column) -> Column:
        return transform(
            array_except(array_indices(lines), removed), lambda number: lines[number]
        )

    return array_join(let(split(text, "\n"), rest), "\n")
