"""Line-first quality filtering, in built-in functions and without a shuffle.

Lines that look like menus, boilerplate or debris are removed first. A document is then rejected if
that took too much of it, or if it was too short or too repetitive to begin with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_instr,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from wardcast.llm.frames import text_or_empty, unique_column_names, expand_struct

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
SENTENCE_MARK = "[.!?…。！？؟।]"
SENTENCE_END = rf"""(?:{SENTENCE_MARK}|[:;])["'”’»)\]]*\s*\z"""
PUNCTUATION_RUN = r"[!?#*$%&<>=~^]{2,}"
MENU_SEPARATOR = r"[|›·•]| [>»/] "

# How lines of site navigation begin, and what legal and technical notices say.
MENU_PHRASES = (
    "skip to (?:main )?content",
    "back to top",
    "(?:sign|log) (?:in|out|up)",
    "(?:read|learn|show) more",
    "(?:next|previous) (?:page|post|article)",
    "share (?:this|on)",
    "click here",
    "add to (?:cart|basket)",
)
NOTICE_PHRASES = (
    "all rights reserved",
    "(?:©|copyright(?: \\(c\\))?) ?\\d{4}",
    "(?:privacy|cookie) policy",
    "terms of (?:use|service)",
    "uses? cookies",
    "(?:enable|requires) javascript",
    "subscribe to our",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits for documents and for their lines. Lengths are in characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    chars_per_mark_run: int = 25
    chars_per_menu_entry: int = 25
    longest_menu_phrase: int = 40
    longest_notice: int = 200
    shortest_repeated_line: int = 30

    def fails_punctuation(self, line: Column) -> Column:
        """Most of the line ends no sentence, or it is strewn with runs like ``!!`` or ``###``."""
        last_mark = regexp_instr(reverse(line), lit(SENTENCE_MARK))
        open_ended = ~right(line, lit(16)).rlike(SENTENCE_END)
        unfinished = open_ended & ~last_mark.between(1, length(line) / 2)
        return unfinished | _is_dense(line, PUNCTUATION_RUN, 3, self.chars_per_mark_run)

    def is_navigation(self, line: Column) -> Column:
        """Short entries between separators, or a short line that starts like a link."""
        is_link = _matches_short_line(
            line, MENU_PHRASES, r"^\s*(?:{})\b", self.longest_menu_phrase
        )
        return is_link | _is_dense(line, MENU_SEPARATOR, 2, self.chars_per_menu_entry)

    def is_boilerplate(self, line: Column) -> Column:
        """A short line with the wording of a notice."""
        return _matches_short_line(line, NOTICE_PHRASES, "{}", self.longest_notice)

    def passes(self, line: Column) -> Column:
        """Whether a line stays. Blank lines do, since they part paragraphs."""
        fails = (
            self.fails_punctuation(line)
            | self.is_navigation(line)
            | self.is_boilerplate(line)
        )
        return ~line.rlike(WORD) | ~fails


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add to each row of ``docs`` (text) its measures and verdict, replacing columns so named.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count the whole original text;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside any three-word run that occurs twice or more;
    - ``base_failed``: too few words, or too many repeated ones;
    - ``clean_text``: the text without failing lines and without repeats of long lines;
    - ``n_lines_removed`` and ``lost_chars``: what that took away;
    - ``kept``: not ``base_failed``, and at most ``max_lost_percent`` of the characters were lost.

    A null or empty text counts zero throughout and is rejected. Each row is judged alone and whole,
    so ids, ties and repeated rows don't matter, and an empty table gives an empty result.
    """
    text = text_or_empty("text")
    words, lines, runs, good, repeats, clean = working = unique_column_names(
        docs, "words", "lines", "runs", "good", "repeats", "clean"
    )
    split = {words: regexp_extract_all(text, lit(WORD), 0), lines: F.split(text, "\n")}
    once = _deduplicate_lines(col(lines), rules.shortest_repeated_line)
    measured = (
        docs.withColumns(split)
        .withColumns(
            {runs: _sorted_trigrams(col(words)), good: F.filter(once, rules.passes)}
        )
        .withColumns(
            {
                repeats: _count_repeated_trigram_words(col(runs)),
                clean: array_join(good, "\n"),
            }
        )
    )

    worded = F.filter(lines, lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": size(worded) - size(array_distinct(worded)),
        "n_repeat_words": col(repeats),
        "n_lines_removed": size(lines) - size(good),
        "lost_chars": length(text) - length(clean),
    }
    counts = {name: count.cast("long") for name, count in counts.items()}
    repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.min_words) | repetitive
    gutted = 100 * counts["lost_chars"] > rules.max_lost_percent * length(text).cast(
        "long"
    )
    verdict = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~gutted,
        "clean_text": col(clean),
    }
    record = struct(*(value.alias(name) for name, value in (counts | verdict).items()))
    return expand_struct(measured, record).drop(*working)


def _is_dense(line: Column, pattern: str, at_least: int, chars_each: int) -> Column:
    needed = greatest(lit(at_least), length(line) / chars_each)
    return regexp_count(line, lit(pattern)) >= needed


def _matches_short_line(
    line: Column, phrases: tuple[str, ...], form: str, longest: int
) -> Column:
    return (length(line) <= longest) & line.rlike(
        "(?i)" + form.format("|".join(phrases))
    )


def _deduplicate_lines(lines: Column, shortest: int) -> Column:
    """Keep the first of equal long lines. Short ones are made distinct by their place meanwhile."""

    def marked(line: Column, place: Column) -> Column:
        return when(length(line) >= shortest, line).otherwise(
            concat_ws("\n", line, place)
        )

    distinct = array_distinct(transform(lines, marked))
    return transform(distinct, lambda line: substring_index(line, "\n", 1))


def _sorted_trigrams(words: Column) -> Column:
    """All three-word runs with their places, sorted so that equal ones are neighbours."""
    count = greatest(size(words) - 2, lit(1))
    shifted = [
        F.slice(words, 1 + shift, count).alias(name) for shift, name in enumerate("abc")
    ]
    return sort_array(arrays_zip(*shifted, sequence(lit(1), count).alias("place")))


def _count_repeated_trigram_words(runs: Column) -> Column:
    def places_if_equal(one: Column, other: Column) -> Column:
        equal = (
            (one["c"] == other["c"])
            & (one["b"] == other["b"])
            & (one["a"] == other["a"])
        )
        places = [run["place"] + shift for run in (one, other) for shift in range(3)]
        return when(equal, array(*places)).otherwise(array())

    following = F.slice(runs, 2, size(runs))
    return size(array_distinct(flatten(zip_with(runs, following, places_if_equal))))
