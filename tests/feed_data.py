"""Feed response builders for tests. All articles, posts, products and URLs are synthetic."""

import json

from buyerpulse.models.sentiment import LexiconScorer
from tests.support import at

WORD_MODEL = [
    {
        "word": "good",
        "negative_weight": 0,
        "neutral_weight": 0,
        "positive_weight": 2,
        "word_vector": [1.0, 0.0],
    },
    {
        "word": "bad",
        "negative_weight": 2,
        "neutral_weight": 0,
        "positive_weight": 0,
        "word_vector": [0.0, 1.0],
    },
]
SCORER = LexiconScorer({"good": (0, 0, 2), "bad": (2, 0, 0)})


def make_response(
    seq: int, body: dict | str | None, run: int = 1, day: float = 30, **fields
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    defaults = {"category": "Toys", "search_query": "toys", "status": 200}
    return {
        "request_seq": seq,
        "run_id": run,
        "collected_at": at(day),
        "body": text,
        **defaults,
        **fields,
    }


def make_article(
    url: str | None, title: str | None = "good", day: float = 0, **fields
) -> dict:
    return {"url": url, "title": title, "publishedAt": at(day).isoformat(), **fields}


def news(seq: int, *articles: dict | None, **fields) -> dict:
    return make_response(seq, {"articles": articles}, **fields)


def post(text: str | None, day: float = 0, **fields) -> dict:
    return {"data": {"selftext": text, "created_utc": at(day).timestamp(), **fields}}


def posts(seq: int, *entries: dict | None, **fields) -> dict:
    return make_response(seq, {"data": {"children": entries}}, **fields)


def search(seq: int, *asins: str | None, **fields) -> dict:
    return make_response(
        seq,
        {
            "data": {
                "products": [{"asin": asin, "brand": f"brand {seq}"} for asin in asins]
            }
        },
        **fields,
    )


def page(
    seq: int, asin: str, *texts: str | None, rating: object = "5", **fields
) -> dict:
    reviews = [
        {"review_text": text, "rating": rating, "reviewer_name": f"name {seq}"}
        for text in texts
    ]
    return make_response(seq, {"data": {"reviews": reviews}}, asin=asin, **fields)
