"""Test data builders for the input tables. All films, people, pages and URLs are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmill.sources.schemas import TABLE_SCHEMAS

CRAWL_START = datetime(2021, 1, 4)

RATES = [
    {"currency": currency, "usd_per_unit": Decimal(rate)}
    for currency, rate in {
        "USD": "1",
        "EUR": "1.25",
        "GBP": "1.5",
        "JPY": "0.01",
        "RUB": "0.0125",
        "KRW": "0.00087341",
        "FRF": "0.18",
        "ISK": "0.0075",
    }.items()
]


def make_credit(person_id, profession="ACTOR"):
    return {"personId": person_id, "professionKey": profession}


def make_film(doc_id, **values):
    """Build a film document. The film id defaults to ``doc_id`` and all other fields default to null."""
    get_value = values.get

    def to_structs(key, names):
        return None if names is None else [{key: name} for name in names]

    return {
        "_id": doc_id,
        "data": {
            "filmId": get_value("film_id", doc_id),
            "nameRu": get_value("name"),
            "year": get_value("year"),
            "countries": to_structs("country", get_value("countries")),
            "genres": to_structs("genre", get_value("genres")),
            "ratingAgeLimits": get_value("age_limit"),
        },
        "rating": {
            "rating": get_value("rating"),
            "ratingImdb": get_value("external"),
            "ratingFilmCritics": get_value("critics"),
        },
        "review": {
            "reviewAllCount": get_value("reviews"),
            "reviewAllPositiveRatio": get_value("audience"),
        },
        "budget": {
            "budget": get_value("budget"),
            "grossWorld": get_value("world"),
            "grossRu": get_value("russia"),
            "grossUsa": get_value("usa"),
        },
        "persons": get_value("persons"),
    }


def make_response(
    response_id,
    kind,
    body,
    film_ref=None,
    status=200,
    page=None,
    run_id=1,
    second=None,
    url=None,
):
    """Build a raw response row fetched ``second`` seconds (default: ``response_id``) after ``CRAWL_START``."""
    return {
        "response_id": response_id,
        "run_id": run_id,
        "fetched_at": CRAWL_START
        + timedelta(seconds=response_id if second is None else second),
        "kind": kind,
        "page": page,
        "film_ref": None if film_ref is None else str(film_ref),
        "url": url or f"https://films.example/{kind}/{film_ref or page}",
        "status": status,
        "body": body,
    }


def make_crawl_run(run_id, start_page=1, start_film=1, end_page=None, end_film=50):
    bounds = {
        "start_page": start_page,
        "start_film": start_film,
        "end_page": end_page,
        "end_film": end_film,
    }
    return {"run_id": run_id, "started_at": CRAWL_START, **bounds}


def make_listing_page(*film_ids):
    return "".join(
        f'<a class="selection-film-item-meta__link" href="/film/{film_id}/">x</a>'
        for film_id in film_ids
    )


def make_reviews_page(**items):
    entries = "".join(
        f'<li class="{css_class}"><b>{value}</b></li>'
        for css_class, value in items.items()
    )
    return f'<ul class="resp_type">{entries}</ul>'


def record(film_id, name=None, data=None, **fields):
    """Build the JSON string for a film document or payload."""
    return json.dumps(
        {"data": {"filmId": film_id, "nameRu": name, **(data or {})}, **fields},
        ensure_ascii=False,
    )


def make_film_responses(film_id, name=None):
    """Build the payload, reviews and staff responses needed to assemble a film."""
    bodies = {
        "film": record(film_id, name),
        "reviews": make_reviews_page(all=1),
        "staff": "[]",
    }
    return [
        make_response(100 * film_id + offset, kind, body, film_id)
        for offset, (kind, body) in enumerate(bodies.items())
    ]


def make_snapshot_file(*records):
    """Build the lines of a valid snapshot file containing ``records``."""
    return [
        "[",
        *",\n".join([json.dumps({"count": len(records)}), *records]).split("\n"),
        "]",
    ]


def snapshot_lines(**files):
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def create_df_from_columns(spark, **columns):
    """Create a DataFrame from the given columns, inferring the schema from their values."""
    return spark.createDataFrame(pa.table(columns))


def read_stored_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def append_parquet_file(data_dir, table_name, rows):
    """Append ``rows`` to ``table_name`` as a new Parquet file and return the table path."""
    table_path = Path(data_dir, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_path / f"part-{len(list(table_path.iterdir())):03}.parquet",
    )
    return str(table_path)


def write_tables(data_dir, files=1, **tables):
    """Write every input table to ``data_dir``, distributing rows round-robin across ``files`` files.

    Omitted tables are empty, except ``rates``, which defaults to ``RATES``.
    """
    for table_name in TABLE_SCHEMAS:
        rows = list(tables.get(table_name, RATES if table_name == "rates" else []))
        for part in range(files):
            append_parquet_file(data_dir, table_name, rows[part::files])
    return str(data_dir)
