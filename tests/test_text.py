"""Compare text cleaning with a reference implementation that applies each rule in order."""

import random
import re
from collections.abc import Sequence

import pytest

from newsloom.functions.text import (
    DEFAULT_STOP_WORDS,
    TextCleaner,
    extract_hashtags,
    split_camel_case,
)
from tests.support import evaluate_expression

# Synthetic fragments, concatenated at random to exercise interactions between the cleaning rules.
_FRAGMENTS = [
    *"RT R T # @ @x http ht tp http://a.example t_end t_ end . - ! ' _ é 😀 cat Dog 7".split(),
    *[
        "\n",
        "\t",
        " ",
        "\x0b",
        " ",
        " ",
        " ",
        " the",
        " the",
        " a",
        " a",
        " her",
        " out",
        " of",
    ],
]


def clean_text_reference(text: str, stop_words: Sequence[str]) -> str:
    for pattern in (r"http\S+", r"@\w+", "#", "RT"):
        text = re.sub(pattern, "", text, flags=re.ASCII)
    spaced_text = text.translate(str.maketrans(".!?-", "    "))
    text = "".join(
        char
        for char in spaced_text
        if char in " '" or (char.isascii() and char.isalnum())
    )
    for word in stop_words:
        text = text.replace(f" {word} ", " ")
    return re.sub(" +", " ", text)


@pytest.mark.parametrize(
    "stop_words",
    [
        (),
        ("the", "a", "her", "a"),
        ("a", "", "the", "'", 'q"\\'),
        ("the", "out of", "a"),
        DEFAULT_STOP_WORDS,
    ],
    ids=["none", "repeated", "odd", "phrase", "default"],
)
def test_cleaning_matches_reference_implementation(spark, stop_words):
    random_choices = random.Random(7).choices
    texts = [
        "".join(random_choices(_FRAGMENTS, k=length))
        for length in range(30)
        for _ in range(60)
    ]
    expected = [
        [
            (position, clean_text_reference(segment, stop_words))
            for position, segment in enumerate(text.split("t_end"), start=1)
            if segment
        ]
        for text in texts
    ]
    assert (
        evaluate_expression(
            spark, TextCleaner(stop_words).pieces("text"), "text string", texts
        )
        == expected
    )


def test_cleaning_handles_edge_cases(spark):
    examples = {
        " the the cat ": " the cat ",
        " a the a ": " a ",
        "the cat The the": "the cat The the",
        "ART START": "A STA",
        "R@someone#T RRTT R@T": " RT R",
        "@namehttp://a.example/x rest": " rest",
        "a\nb\tc": "abc",
        "don't-stop.now!": "don't stop now ",
        "café ₹50": "caf 50",
        "sort_ending": "ing",
        "first t_end": "first ",
        "first t_end$": "",
        "t_end": None,
        None: None,
    }
    cleaned = evaluate_expression(
        spark, TextCleaner(("the", "a")).last_piece("text"), "text string", examples
    )
    assert cleaned == list(examples.values())


def test_long_text_is_cleaned_without_truncation(spark):
    words = [f"w{i}" for i in range(30_000)]
    text = f"@{'x' * 50_000} " + " the ".join(words)
    assert evaluate_expression(
        spark, TextCleaner().tokens("text"), "text string", [text]
    ) == [words]


def test_hashtags_are_distinct_and_sorted(spark):
    texts = ["#b#a x#b # #é #a_1", "", None]
    assert evaluate_expression(
        spark, extract_hashtags("text"), "text string", texts
    ) == [["a", "a_1", "b"], [], None]


def test_camel_case_is_split_before_capitals(spark):
    assert evaluate_expression(
        spark, split_camel_case("text"), "text string", ["#RiverPlanUK"]
    ) == ["#River Plan UK"]
