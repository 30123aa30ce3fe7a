"""Cleaning of headline and post texts, entirely in built-in expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    try_element_at,
)

SEGMENT_MARKER = "t_end"

# Cleaning deletes links, then mentions, then "#", then "RT", then all other symbols. One pattern
# does it in a single scan: a mention stops where a link begins, and "RT" may enclose what would
# have been deleted before it.
_LINK = r"http\S+"
_MENTION = rf"@(?:(?!{_LINK})\w)++"
_REPOST_MARKER = rf"R(?:{_MENTION}|#)*+T"
_WORD_BREAKS = " .!?-"
_NOISE = "|".join([_LINK, _MENTION, _REPOST_MARKER, rf"[^\p{{Alnum}}'{_WORD_BREAKS}]"])

_CLEAN_TEXT = re.compile("[A-Za-z0-9' ]*")

# English stop words in their order of removal, for deployments without a list of their own.
DEFAULT_STOP_WORDS = tuple("""
    ourselves her between yourself but again there about once during out very having with they own
    an be some for do its yours such into of most itself other off is am or who as from him each
    the themselves until below are we these your his through don nor me were her more himself this
    down should our their while above both up to ours had she all no when at any before them same
    and been have in will on does yourselves then that because what over why so can did not now
    under he you herself has just where too only myself which those i after few whom being if
    theirs my against a by doing it how further was here than
    """.split())


def tokens(text: Column | str) -> Column:
    """The non-empty, space-separated parts of a text; none for null."""
    return array_remove(split(coalesce(text, lit("")), " "), "")


def has_nonempty_segment(text: Column | str) -> Column:
    """Whether anything is left of `text` between its segment markers."""
    return replace(text, lit(SEGMENT_MARKER), lit("")) != ""


def extract_hashtags(text: Column | str) -> Column:
    """The distinct hashtags of a text, without "#", in byte order."""
    return sort_array(array_distinct(regexp_extract_all(text, lit(r"#(\w+)"), 1)))


def split_camel_case(text: Column | str) -> Column:
    """Put a space wherever a capital follows a lower-case letter: "RiverPlan" is two words."""
    return regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")


@dataclass(frozen=True)
class TextCleaner:
    """Cuts texts at the segment marker and strips links, mentions, punctuation and stop words.

    Stop words go one after the other, each in one pass, and only between two spaces: the first
    and last word of a piece stay, and so does every second one of a repeated stop word. Runs of
    spaces then collapse. Nothing is trimmed or lower-cased. Stored texts were cleaned this way,
    so matching relies on it.
    """

    stop_words: Sequence[str] = DEFAULT_STOP_WORDS

    def pieces(self, text: Column | str) -> Column:
        """The non-empty pieces as an array of (segment, text); numbering counts empty ones too."""
        numbered = "(text, index) -> if(text IS NULL, NULL, struct(index + 1 AS segment, text))"
        pieces = array_compact(_transform_with_sql(self._cleaned(text), numbered))
        return pieces.cast("array<struct<segment int, text string>>")

    def last_piece(self, text: Column | str) -> Column:
        """The last non-empty piece, cleaned: the form in which the store keeps a headline."""
        return try_element_at(array_compact(self._cleaned(text)), lit(-1))

    def tokens(self, text: Column | str) -> Column:
        """The tokens of all cleaned pieces together."""
        return tokens(array_join(self._cleaned(text), " "))

    def content_words(self, words: Column) -> Column:
        """The tokens `words` without any stop word, wherever it stands."""
        listed = split(
            lit(" ".join(word for word in self.stop_words if " " not in word)), " "
        )
        return F.filter(words, lambda word: ~array_contains(listed, word))

    def _cleaned(self, text: Column | str) -> Column:
        """Each piece of `text`, cleaned; null for those that were empty to begin with."""
        words = f"""split(regexp_replace(piece, r"{_NOISE}", ''), '[{_WORD_BREAKS}]')"""
        pieces = _transform_with_sql(
            split(text, SEGMENT_MARKER), f"piece -> if(piece = '', NULL, {words})"
        )
        return _transform_with_sql(
            pieces, f"words -> {self._joined_without_stop_words()}"
        )

    def _joined_without_stop_words(self) -> str:
        """SQL for the cleaned text of the array `words`, in which a double space is an empty word.

        The passes only interfere with each other if a stop word occurs twice or an entry of the
        list is no single word. Everywhere else one filter over the words does their work.
        """
        entries = [word for word in self.stop_words if _CLEAN_TEXT.fullmatch(word)]
        listed = ", ".join(f'r"{word}"' for word in [*entries, ""])
        if any(" " in word or not word for word in entries):
            return _remove_stop_words_sql(f"array({listed})")
        passes = f"filter(array({listed}), word -> array_contains(found, word))"
        is_kept = (
            f"(word, index) -> word NOT IN ({listed}) OR index IN (0, size(words) - 1)"
        )
        return f"""transform(
            array(filter(words, word -> word IN ({listed}) AND word != '')),
            found -> if(
                size(found) > 1 AND size(array_distinct(found)) < size(found),
                {_remove_stop_words_sql(passes)},
                array_join(filter(words, {is_kept}), ' ')
            )
        )[0]"""


def _remove_stop_words_sql(stop_words: str) -> str:
    """SQL that joins the array `words` and removes the array `stop_words` from it one by one."""
    return f"""aggregate(
        {stop_words},
        array_join(words, ' '),
        (rest, word) -> replace(rest, ' ' || word || ' ', ' '),
        rest -> regexp_replace(rest, '  +', ' ')
    )"""


def _transform_with_sql(items: Column, function: str) -> Column:
    """`F.transform` with a function written in SQL, which takes a long word list in one call."""
    return call_function("transform", items, expr(function))
