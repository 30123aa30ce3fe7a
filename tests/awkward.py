"""Small synthetic input tables with a high proportion of edge cases.

Texts come from a tiny vocabulary and timestamps from a coarse grid, so that ties, duplicates, pairs
exactly at a threshold and rows exactly on a window boundary all occur. Malformed values are included too.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import START, make_message

STOP_WORDS = ["the", "a", "of", "her", "a", "out of", "in"]

_WORDS = """
    river plan vote mayor storm coast bank rate cut team final win court fine port strike
    River Plan Storm don't 42 ART the the a a of her in out
""".split()
_NOISE = [
    "t_end",
    "t_end",
    "RT",
    "#Plan",
    "#vote#storm",
    "@mayor",
    "http://x.example/a",
    "é",
    "-",
    "\n",
]
_SOURCES = ["cards"] * 6 + ["wire"] * 5 + ["search"] * 5 + ["Wire", "blog", "", None]
_TRENDS = [
    "#RiverPlan",
    "storm coast",
    "Storm Coast",
    "vote",
    "???",
    "the",
    "never seen",
]
_KEYS = [
    "09:05 pm-06 Mar 2025",
    "12:00 am-01 Mar 2025",
    "12:00 pm-29 Feb 2024",
    "09:05 pm-04 Feb 2025",
    "09:05 PM-06 Mar 2025",
    "09:05 pm-31 Feb 2025",
    "00:05 am-06 Mar 2025",
    "2025-03-06T21:05:00Z",
    "2025-02-04T21:04:59Z",
    "2025-03-06T21:05:60Z",
    "2025-03-06T24:00:00Z",
    "2025-13-06T21:05:00Z",
    "2025-03-06T21:05:00Z\n",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b'{"_id": "1',
    b"[]",
    b'{"_id":"1","text":"x","source":"s"} x',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, in random order."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "stop_words": list(enumerate(STOP_WORDS)),
        "headline_archive": [
            generator.archived(row_id) for row_id in range(-20, 280, 2)
        ],
        "stored_headlines": [
            generator.stored(key) for key in [*_KEYS, *map(str, range(25))]
        ],
        "headline_messages": [
            generator.headline(offset) for offset in range(-300, 1300, 9)
        ],
        "post_messages": [generator.post(offset) for offset in range(-50, 550, 3)],
        "post_results": [generator.result(result_id) for result_id in range(200)],
        "trend_responses": [
            generator.trend_list(response_id) for response_id in range(30)
        ],
        "api_responses": [generator.response(response_id) for response_id in range(16)],
        "category_pages": [generator.page(page_id) for page_id in range(12)],
    }
    tables["post_results"] += generator.sample(tables["post_results"], 25)
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._stock = [self._fresh_text() for _ in range(4)]

    def text(self) -> str | None:
        draw = self.random()
        if draw < 0.06:
            return self.choice([None, "", " ", "t_end", "???", "t_endt_end x"])
        return self.choice(self._stock) if draw < 0.3 else self._fresh_text()

    def time(self) -> datetime:
        hours = self.choice([0, 0.5, 1, 12, 12.5, 13, 24, 25, 36, 48, 49, 60, 72])
        return START + timedelta(
            hours=hours, microseconds=self.choice([-1, 0, 0, 1, 2_000_000])
        )

    def key(self) -> str | None:
        return self.choice(
            [*_KEYS, *map(str, range(15, 40)), "20", "20", "20", "20", "", None]
        )

    def archived(self, row_id: int) -> tuple:
        category = self.choice(["sports", "world", None])
        return (
            row_id,
            self.key(),
            self.text(),
            self.choice(_SOURCES),
            category,
            self.time(),
        )

    def stored(self, key: str) -> tuple:
        score = self.choice([1000, 1000, 2000, 0, -7, None, 2**63 - 5, -(2**63) + 5])
        source = "cards" if "m-" in key else self.choice(["wire"] * 5 + [None])
        return key, self.text(), self.text(), score, source

    def headline(self, offset: int) -> tuple:
        if self.random() < 0.05:
            return offset, self.time(), self.choice(_MALFORMED_PAYLOADS)
        source = self.choice(_SOURCES)
        return make_message(
            offset, self.time(), _id=self.key(), text=self.text(), source=source
        )

    def post(self, offset: int) -> tuple:
        if self.random() < 0.05:
            return offset, self.time(), self.choice(_MALFORMED_PAYLOADS)
        score = self.choice(
            [*range(-3, 30), 2**31 - 1, -(2**31), 2**31, "7", 1.5, None]
        )
        post_id = self.choice([7, *range(60)])
        return make_message(
            offset, self.time(), _id=post_id, text=self.text(), source="s", score=score
        )

    def result(self, result_id: int) -> tuple:
        counts = [self.choice([*range(12), None, 2**31 - 1]) for _ in range(3)]
        original = self.choice(
            [None, {"full_text": self.text(), "favorite_count": counts[2]}]
        )
        return (
            *(
                result_id,
                result_id // 40,
                self.choice(_TRENDS),
                self.time(),
                2**54 + self.randrange(70),
            ),
            *(
                self.choice([1, 2, 3, None]),
                self.choice([self.time(), self.time(), None]),
            ),
            *(
                self.choice(["en"] * 5 + ["EN", None]),
                self.text(),
                counts[0],
                counts[1],
            ),
            *(self.choice([None, None, 5, 2**54]), original),
        )

    def trend_list(self, response_id: int) -> tuple:
        volumes = [None, 5, "5", 1.5, 2**63 - 1, 2**63]
        names = [*_TRENDS, "", None]
        blocks = [
            {
                "trends": [
                    {"name": self.choice(names), "volume": self.choice(volumes)}
                    for _ in "abc"
                ]
            }
            for _ in range(self.randrange(3))
        ]
        blocks.insert(
            1, self.choice([{}, {"trends": None}, {"trends": [None, {}]}, None])
        )
        return (
            response_id,
            response_id % 2,
            self.time(),
            self._damaged(json.dumps(blocks)),
        )

    def response(self, response_id: int) -> tuple:
        items = [
            {
                "id": self.choice([self.key(), 2**60]),
                "publishedAt": self.key(),
                "title": self.text(),
            }
            for _ in range(self.randrange(9))
        ]
        body = json.dumps(
            {"articles": items, "value": [*items, None, {"Title": "x"}, 7]}
        )
        feed = self.choice(["wire", "wire", "search", "search", "Wire"])
        return response_id, response_id % 3, feed, self.time(), 200, self._damaged(body)

    def page(self, page_id: int) -> tuple:
        cards = "".join(
            f'<div class="news-card"><div class="news-card-title"><a>{self._fresh_text()}</a></div>'
            f'<i class="time">0{self.randrange(1, 9)}:00 pm</i><i class="date">06 Mar 2025</i></div>'
            for _ in range(self.randrange(6))
        )
        html = self.choice([f"<html>{cards}</html>"] * 5 + [None])
        return page_id, page_id % 4, "world", self.time(), 200, html

    def _fresh_text(self) -> str:
        rare_words = [f"w{self.randrange(150)}" for _ in range(40)]
        return " ".join(
            self.choices(
                _WORDS + _NOISE + rare_words, k=self.choice([1, 4, 8, 10, 12, 30])
            )
        )

    def _damaged(self, body: str) -> str | None:
        return self.choice([body] * 16 + [None, body[:-1], body + "]", '{"error": 1}'])
