"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted JSON and HTML.
"""

import json
import math
import random

from tests.support import build

YEARS = [
    "2019",
    "2020",
    "2021",
    "2018",
    "2017",
    "1990",
    "1991",
    " 1987 ",
    "0000",
    "",
    None,
    "199?",
    "2015-2017",
]
YEARS += ["1999\n", "\t1999", "+199", "١٩٩٩", "19999"]
COUNTRIES = (
    ["США"] * 8
    + ["Россия"] * 4
    + ["СССР", "Российская империя", "РСФСР / Российское государство"]
)
COUNTRIES += [
    "сша",
    " США",
    "",
    None,
    'Острова "Юн", Эс',
    "Йемен",
    "И\u0306емен",
    "Ａ",
    "😀",
    "a\\b",
    "две\r\nстроки",
]
GENRES = ["драма"] * 4 + ["комедия", "комедия ", "Драма", "ужасы", "", None]
NAMES = [
    "Мстители",
    "Мстители: Финал",
    "мстители",
    'Он сказал "да"\\',
    "две\nстроки 😀",
    "",
    None,
]
RATINGS = [7.0] * 5 + [5.5, 6.1, 8.3, 9.9, 1.0, -2.0, 0.0, None]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
PERCENTS = ["70%"] * 4 + [
    "0%",
    "100%",
    "66.67%",
    "85",
    "070.0%",
    "85,0%",
    "—",
    "",
    None,
    "5%%",
    ".5%",
    "5.%",
    "70%\n",
]
BUDGETS = [
    "$4 000 000",
    "$4 000 000",
    "€10 000 000",
    "61 000 000 руб.",
    "2 000 000",
    "£1",
    "¥0",
    "KRW 123 456 789",
]
BUDGETS += [
    "FRF 5 000",
    "FRF",
    "XTS 9",
    "$1,000",
    "$1\u00a0000",
    "$",
    "",
    None,
    "usd 5",
    "9" * 18,
    "9" * 19,
]
GROSSES = [None, None, 0, 4_000_000, 50_000, 2_790_439_000, -5]
PROFESSIONS = [
    "DIRECTOR",
    "DIRECTOR",
    "ACTOR",
    "ACTOR",
    "ACTOR",
    "WRITER",
    "director",
    None,
]
FILM_IDS = [*range(40), 2_000_000, 2_000_001, 5_000_000_000]

ERROR_PAGES = [
    '<form action="/checkcaptcha">',
    '<h1 class="error-message__title">Ошибка</h1>',
    "<h1 id='top'\n class='error-message__title'>captcha</h1>",
]
NON_ERROR_PAGES = [
    "",
    "<style>.error-message__title {}</style>",
    '<h2 class="error-message__title">Captcha</h2>',
    '<h1 class="error-message__title big" data-class="error-message__title">',
]


def generate_tables(seed):
    rng = random.Random(seed)
    bounds = [-1, 0, 1, 1, 2, 3, 60]
    runs = [
        build.make_crawl_run(
            run_id, *map(rng.choice, [bounds, bounds, [None, *bounds], bounds])
        )
        for run_id in range(12)
    ]
    return {
        "films": _generate_films(rng),
        "responses": _generate_responses(rng),
        "crawl_runs": runs,
        "snapshot_lines": _generate_snapshot_lines(rng),
    }


def _random_list(rng, values, max_size=4):
    return (
        None if rng.random() < 0.1 else rng.choices(values, k=rng.randint(0, max_size))
    )


def _generate_films(rng):
    person_ids = [1] * 20 + [None, -3, 2**40, *range(2, 60)]
    credits = [
        None,
        *(
            build.make_credit(rng.choice(person_ids), rng.choice(PROFESSIONS))
            for _ in range(90)
        ),
    ]
    films = []
    for doc_id in rng.sample(range(-50, 10_000), 300):
        document = build.make_film(
            doc_id,
            film_id=rng.choice(
                [
                    7,
                    None,
                    rng.randrange(10),
                    100 + rng.randrange(300),
                    100 + rng.randrange(300),
                ]
            ),
            name=rng.choice(NAMES),
            year=rng.choice(YEARS),
            countries=_random_list(rng, COUNTRIES),
            genres=_random_list(rng, GENRES),
            age_limit=rng.choice([0, 6, 12, 16, 18, 21, -1, None]),
            rating=rng.choice(RATINGS + NON_FINITE_VALUES),
            external=rng.choice(RATINGS + NON_FINITE_VALUES),
            critics=rng.choice(PERCENTS),
            audience=rng.choice(PERCENTS),
            reviews=rng.choice([None, 0, -1, 1, 5, 9]),
            budget=rng.choice(BUDGETS),
            world=rng.choice(GROSSES),
            russia=rng.choice(GROSSES),
            usa=rng.choice(GROSSES),
            persons=_random_list(rng, credits, 6),
        )
        for struct_field in ("rating", "review", "budget"):
            if rng.random() < 0.05:
                document[struct_field] = None
        for array_field in ("countries", "genres"):
            if document["data"][array_field] and rng.random() < 0.1:
                document["data"][array_field].insert(0, None)
        films.append(document)
    return films + [
        {**document, "_id": 20_000 + index} for index, document in enumerate(films[:25])
    ]


def _maybe_corrupt_json(rng, value, indent=None):
    """Serialize ``value`` to JSON, occasionally returning a malformed or altered variant instead."""
    text = json.dumps(value, ensure_ascii=rng.random() < 0.3, indent=indent)
    variants = [
        text[:-1],
        text[: len(text) // 2],
        f"{text} x",
        f"{text},{text}",
        f"{text}}}",
        f"[{text}]",
        "null",
        "7",
    ]
    variants += [
        text.replace('"', "'"),
        '{"data": null}',
        '{"data": []}',
        '{"message": "нет"}',
        f" {text} ",
    ]
    return rng.choice(variants) if rng.random() < 0.15 else text


def _generate_document(rng, film_id):
    def generate_structs(key, values):
        sampled = _random_list(rng, values)
        return sampled and [
            rng.choice([{key: value}] * 5 + [None, {}]) for value in sampled
        ]

    data = {
        "filmId": rng.choice([film_id] * 25 + [None, "12", 1.5, True]),
        "nameRu": rng.choice(NAMES),
        "year": rng.choice(YEARS),
        "countries": generate_structs("country", COUNTRIES),
        "genres": generate_structs("genre", GENRES),
        "ratingAgeLimits": rng.choice([0, 18, None]),
        "facts": ["captcha"],
    }
    optional_fields = {
        "rating": {
            "rating": rng.choice([7.0, 7.0, 7, 0.0, 5.5, None]),
            "ratingFilmCritics": rng.choice(PERCENTS[:5]),
        },
        "budget": {
            "budget": rng.choice(BUDGETS),
            "grossWorld": rng.choice([*GROSSES, 1.5, "7", 2**70]),
        },
        "persons": generate_structs("personId", [1, 2, None]),
        "extra": rng.choice([None, "text", {"Reels": [[1, 2**40], [], True, 7.0]}]),
        "count": rng.choice([None, None, 3]),
    }
    fields = [
        ("data", data),
        *rng.sample(list(optional_fields.items()), rng.randint(2, 5)),
    ]
    return dict(rng.sample(fields, len(fields)))


def _generate_listing_page(rng):
    anchor_templates = [
        '<a class="selection-film-item-meta__link" href="{}">',
        "<a\n href='{}' rel='next'\n class='selection-film-item-meta__link'>",
        '<a data-href="/film/1/" class="selection-film-item-meta__link" href="{}">',
        '<a class="selection-film-item-meta__link promo" href="{}">',
        '<abbr class="selection-film-item-meta__link" href="{}">',
        '<a class="selection-film-item-meta__link">',
    ]
    hrefs = ["/film/{}/"] * 6 + [
        "/film/{}",
        "/2021/film/{}//",
        "{}",
        "/film/x{}/",
        "/film/{}/cast/",
        "",
        "1" * 19,
    ]
    hrefs = [
        href.format(rng.choice(FILM_IDS))
        for href in rng.choices(hrefs, k=rng.randrange(12))
    ]
    links = [rng.choice(anchor_templates).format(href) for href in hrefs]
    page_labels = rng.choices(["1", "3", " 2\n", "…", "1234567890"], k=rng.randrange(3))
    return "Фильм</a><br>".join([*links, ""]) + "".join(
        f'<a class="paginator__page-number">{n}</a>' for n in page_labels
    )


def _generate_reviews_page(rng):
    templates = ['<li class="{}"><b>{}</b></li>'] * 8 + [
        '<li class="{}">нет<br></li>',
        '<li class="{}"><b>{}</b>',
    ]
    templates += [
        "<li\n class='{}'><a href='#'>Всего: <b class='n'>{}</b></a><br><b>+1</b></li>"
    ] * 3
    classes = ["all", "pos", "neg", "neut", "perc", "all active", "friends"]
    values = ["0", "7", "12", "345", "007"] * 4 + [
        "66.67%",
        "1 2",
        " 3",
        "",
        "1234567890",
    ]
    html_lists = [
        f'<ul class="{rng.choice(["resp_type", "resp_type", "resp_type_old"])}">'
        + "".join(
            rng.choice(templates).format(rng.choice(classes), rng.choice(values))
            for _ in range(rng.randrange(4))
        )
        for _ in range(rng.randrange(3))
    ]
    return "</ul><p><b>Отзыв</b>".join([*html_lists, ""])


def _generate_response_body(rng, kind, film_id):
    if kind == "film":
        return _maybe_corrupt_json(
            rng, _generate_document(rng, film_id), indent=rng.choice([None, 1])
        )
    if kind == "staff":
        staff = [
            {
                "staffId": 2**40,
                "nameRu": name,
                "professionKey": "ACTOR",
                "posterUrl": "x",
            }
            for name in NAMES
        ]
        return _maybe_corrupt_json(rng, _random_list(rng, [*staff, {}, None]))
    page = (
        _generate_listing_page(rng)
        if kind == "listing"
        else _generate_reviews_page(rng)
    )
    return rng.choice(ERROR_PAGES + NON_ERROR_PAGES * 5) + page


def _generate_responses(rng):
    responses = []
    for response_id in rng.sample(range(10_000), 900):
        kind = rng.choice(
            ["film", "staff", "reviews"] * 6 + ["listing"] * 3 + ["poster"]
        )
        is_hot_key = rng.random() < 0.33
        film_id = 21 if is_hot_key else rng.choice(FILM_IDS)
        film_refs = [film_id] * 20 + [f"0{film_id}", f"{film_id} ", None]
        responses.append(
            build.make_response(
                response_id,
                kind,
                rng.choice(
                    [_generate_response_body(rng, kind, film_id)] * 15 + [None, ""]
                ),
                film_ref=None if kind == "listing" else rng.choice(film_refs),
                status=rng.choice([200] * 15 + [404, 404, 401, 429, 500, None]),
                page=rng.choice([1, 2, 3, 4, None]) if kind == "listing" else None,
                run_id=3 if is_hot_key else rng.randrange(2, 14),
                second=30 * rng.randrange(150) + rng.choice([0, 0, 0, 0.000001]),
            )
        )
    return rng.sample(
        responses + responses[:40] + responses[:1] * 20, len(responses) + 60
    )


def _generate_snapshot_lines(rng):
    def generate_line():
        return _maybe_corrupt_json(
            rng, _generate_document(rng, rng.choice(FILM_IDS + list(range(100, 200))))
        )

    files = {
        "large": build.make_snapshot_file(
            *[build.record(300 + number % 90, str(number)) for number in range(120)]
        )
    }
    files |= {
        "blank": ["", ""],
        "bracket": ["["],
        "empty": build.make_snapshot_file(),
        "dangling": ["[", '{"count": 0},', "", "]"],
    }
    files |= {"miscounted": ["[", '{"count": 2},', build.record(500), "]"]}
    for number in range(70):
        lines = build.make_snapshot_file(
            *[generate_line() for _ in range(rng.randrange(6))]
        )
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            position = rng.randrange(len(lines) + 1)
            injected_line = rng.choice(
                [
                    "",
                    "",
                    "[",
                    "]",
                    "],",
                    " ",
                    '{"count": 1.0},',
                    '{"count": 2}',
                    generate_line(),
                    f"{generate_line()},,",
                ]
            )
            lines[position : position + rng.randrange(2)] = [
                injected_line
            ] * rng.randrange(2) or [""]
        files[f"{rng.choice('aZЯＡ😀')}-{number}"] = lines
    rows = build.snapshot_lines(**files)
    return rng.sample(rows, len(rows))
