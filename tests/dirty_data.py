"""Small input tables made up mostly of edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import timedelta

from tests.support import at

WORDS = "good bad fair fan mixer smart TV sofa battery hinge the NOT don't Wi-Fi café_1 4.5 ★ в".split()
SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    ", ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\x1f",
    "\u200b",
    '"',
    "\\",
    "%s",
    "-",
]
CATEGORIES = [
    "Wearables",
    "Wearables",
    "Electronics",
    "electronics ",
    "_A/B=c%",
    "",
    None,
]
LABELS = [
    "Positive",
    "Negative",
    "Positive",
    "Negative",
    "Neutral",
    "positive",
    "Positive ",
    "",
    None,
]
RATINGS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "4.0",
    "4.5",
    " 5\u2003",
    "05",
    "0",
    "-1",
    "4,5",
    "5.",
    "9" * 30,
    "NaN",
    "",
    None,
]
DATE_FORMATS = [
    "%m/%d/%Y",
    "%d-%m-%Y",
    "%Y-%m-%d %H:%M:%S",
    "%m/%d/%Y %I:%M:%S %p",
    " %b %d %Y",
    "On %B %d, %Y.",
]
EDGE_CASE_DATES = ["01/01/1678", "02/30/2024", "12/31/1969", "soon", " ", "", None]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "<html>",
    '{"data": 1, "articles": 1}',
    '{"data": null, "articles": null}',
]


class DirtyDataGenerator:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.pick = self.draw.choice

    def text(self, max_words: int = 8) -> str | None:
        if self.draw.random() < 0.2:
            return self.pick([None, "", " \u3000", "nan", "good " * 600 + "bad " * 700])
        return "".join(
            self.pick(WORDS) + self.pick(SEPARATORS)
            for _ in range(self.draw.randint(1, max_words))
        )

    def time(self):
        return at(self.draw.randrange(70)) + timedelta(
            microseconds=self.pick([0, 0, -1, 1])
        )

    def date(self) -> str | None:
        return (
            self.pick(EDGE_CASE_DATES)
            if self.draw.random() < 0.2
            else self.time().strftime(self.pick(DATE_FORMATS))
        )

    def rows(self, count: int, key_column: str, **columns) -> list[dict]:
        """Generate rows from a list of choices or a callable per column. Keys are unique and include int64 min/max."""
        keys = [-(2**63), 2**63 - 1, *range(-1, count - 3)]
        return [{key_column: key, **self.record(**columns)} for key in keys]

    def record(self, **columns) -> dict:
        return {
            name: source() if callable(source) else self.pick(source)
            for name, source in columns.items()
        }

    def responses(self, build_payload, **fields) -> list[dict]:
        def generate_body() -> str | None:
            size = self.pick([0, 3, 8])
            entries = [
                self.record(**fields) if self.draw.random() < 0.95 else None
                for _ in range(size)
            ]
            valid_json = json.dumps(
                build_payload(entries), ensure_ascii=self.pick([True, False])
            )
            return (
                valid_json
                if self.draw.random() < 0.85
                else self.pick([*MALFORMED_BODIES, valid_json[:-1]])
            )

        response_rows = self.rows(
            60,
            "request_seq",
            run_id=[-1, 0, 1, 1, 2**62],
            category=CATEGORIES[:-1],
            search_query=["fan"],
            asin=["a", "a", "b", " ", ""],
            status=[*[200] * 9, 500, None],
            collected_at=self.time,
            body=generate_body,
        )
        return response_rows + response_rows[::5]

    def published(self) -> str | None:
        invalid = self.pick([None, " ", "", "2024-02-30T00:00:00Z"])
        valid = f"{self.time():%Y-%m-%dT%H:%M:%S}{self.pick(['Z', '.5Z', '+05:30', '-08:00 '])}"
        return invalid if self.draw.random() < 0.03 else valid

    def feeds(self) -> dict[str, list[dict]]:
        text, counts = self.text, [None, 0, -5, 7, 2**62]
        epoch_seconds = [
            None,
            -1.5,
            1e12,
            -6e10,
            *(at(day).timestamp() for day in range(0, 70, 4)),
        ]
        return {
            "news_responses": self.responses(
                lambda entries: {"articles": entries},
                source=[None, {}, {"name": "Wire"}],
                title=text,
                description=text,
                content=[None, "", 7, True],
                url=[None, "", *"abcdefghijklmnopqrstuvwxyzA"],
                publishedAt=self.published,
            ),
            "post_responses": self.responses(
                lambda entries: {
                    "data": {"children": [{"data": entry} for entry in entries]}
                },
                title=text,
                selftext=text,
                subreddit=[None, "gadgets"],
                score=counts,
                num_comments=counts,
                created_utc=epoch_seconds,
            ),
            "product_responses": self.responses(
                lambda entries: {"data": {"products": entries}},
                asin=["a", "b", " ", "", None],
                title=text,
                brand=["Acme", " ACME\u00a0", "É", " ", None],
            ),
            "review_responses": self.responses(
                lambda entries: {"data": {"reviews": entries}},
                review_title=text,
                review_text=lambda: self.text(1),
                rating=[*RATINGS, 4, 2.5],
                review_date=self.date,
                verified_purchase=[True, False, None],
            ),
        }

    def tables(self) -> dict[str, list[dict]]:
        text, short_text = self.text, lambda: self.text(2)
        phrases = ["Smart TV", "fan", "sofa OR smart-tv OR 4", "or", "★", "fan fan"]
        weights = {
            "negative_weight": [0, 0, 2, -1],
            "neutral_weight": [0, 0, 1],
            "positive_weight": [0, 2, 2**31 - 1],
        }
        weights["word_vector"] = lambda: [
            self.draw.randint(-99, 99) / 8 for _ in range(32)
        ]
        stop_words = {
            "general": ["the", "not", "don't", ""],
            "topic": ["good", "the"],
            "term": ["fair"],
        }
        return {
            **self.feeds(),
            "shop_reviews": self.rows(
                150,
                "review_id",
                product_name=short_text,
                rate=RATINGS,
                review=short_text,
                summary=text,
            ),
            "sheet_reviews": self.rows(
                200,
                "review_id",
                product_name=short_text,
                user_review=text,
                star_rating=RATINGS,
                date_of_review=self.date,
                category=CATEGORIES,
                sentiment=LABELS,
            ),
            "labelled_reviews": self.rows(
                300,
                "review_id",
                source=["flipkart", "amazon", "Amazon", "", "..", None],
                product=["fan", "Fan", "sofa 2", " ", None],
                review_text=text,
                rating=RATINGS,
                category=CATEGORIES,
                review_date=self.date,
                sentiment_label=LABELS,
                topic_label=["Sound", "sound", "\uffee", "😡", "", None],
                loaded_at=self.time,
            ),
            "category_keywords": self.rows(
                15,
                "keyword_id",
                feed=["news", "post", "product"],
                category=CATEGORIES[:-1],
                keyword=phrases,
            ),
            "stop_words": [
                {"word": word, "list_name": name}
                for name, words in stop_words.items()
                for word in words
            ],
            "word_model": [
                {"word": word.lower(), **self.record(**weights)}
                for word in [*WORDS[:10], "category"]
            ],
            "analyst_questions": self.rows(
                12, "question_id", asked_at=self.time, question=text
            ),
        }
