"""Small test tables full of edge cases. All text, numbers and corrupt records are synthetic.

The data is deliberately skewed: a third of the news rows share one source, topic, timestamp and
text, and one item accounts for a third of the feedback rows, readings and deliveries.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from newstide.schemas import PLATFORMS, SLICE_COUNT, TABLE_SCHEMAS

NEWS_HEADER = (
    '"IDLink","Title","Headline","Source","Topic","PublishDate","SentimentTitle",'
    '"SentimentHeadline","Facebook","GooglePlus","LinkedIn"'
)
STOP_WORDS = ["the", "of", "a", "i", "i'm", "don't", "it", "it's", "c++", "a.b"]
FIRST_ID = 5_000_000_000

_PLAIN_WORDS = (
    "rates bank growth market vote storm cloud patch trade jobs the of a".split()
)
_EDGE_CASE_WORDS = [
    *(
        "Bank's",
        "BOARD'S",
        "O'Neil’s",
        "half-year",
        "wait...what",
        "café",
        "cafe\u0301",
        "$1,200.50",
    ),
    *(
        "null",
        "NA",
        "\\N",
        "007",
        "1e5",
        "idlink",
        "a_b",
        '"quoted"',
        "back\\",
        "#tag",
        "seq",
    ),
    *(
        "don't",
        "I'm",
        "it's",
        "the,",
        "c++",
        "axb",
        "éthe",
        "𝐀the",
        "state-of-the-art",
        "Рынок",
    ),
    *(
        "@desk_7",
        "me@example.org",
        "http://example.org/a?b=1",
        "http",
        "<b>",
        "</b>",
        "<>",
        "📈📈📈",
    ),
]
_SEPARATORS = [" "] * 14 + [
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\x0b",
    "\x0c",
    "\xa0",
    ", ",
]
_TOPICS = (
    ["economy"] * 5
    + ["health"] * 3
    + ["Economy", "", None, 'a/b=c, "d"\n', "007", "été"]
)
_SOURCES = ["Wire", "Wire", "wire", "Wire ", "Post, Ltd.", "", " \t", None]
_SCORES = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 0.25, 0.25]
_POPULARITY = [None, -2, -1, 0, 0, 1, 1, 22026, 22027, 3_000_000_000]
_TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 1, 6, 48, 720)]
_TIME_JITTER = [timedelta(0)] * 3 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
]
_BASE_TIMESTAMPS = [
    datetime(2015, 11, 10),
    datetime(2016, 7, 8),
    datetime(2016, 5, 1),
    datetime(2016, 3, 13, 2, 30),
    datetime(1969, 12, 31, 23, 10),
]
_RAW_NUMBERS = [
    "",
    "NA",
    "12.0",
    "1e+05",
    "2.5",
    "1.2k",
    "-1.0",
    "9223372036854775808",
    "1-2",
    "-",
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet. Omitted tables are written empty."""
    for name, spark_schema in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(spark_schema)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, folder: Path) -> str:
        news = self._news()
        return write_tables(
            folder,
            news=news,
            feedback=self._feedback(),
            news_feed=self._feed(),
            feedback_readings=self._readings(news),
            news_csv=self._news_records(),
            feedback_csv=self._feedback_lines(),
            stop_words=[(word,) for word in STOP_WORDS],
        )

    def _sometimes(
        self, edge_cases: list, default: object, probability: float = 0.3
    ) -> object:
        return self.pick(edge_cases) if self.random.random() < probability else default

    def _text(self) -> str | None:
        tokens = (
            self._sometimes(_EDGE_CASE_WORDS, self.pick(_PLAIN_WORDS))
            for _ in range(self.random.randint(1, 8))
        )
        text = "".join(token + self.pick(_SEPARATORS) for token in tokens)
        return self._sometimes(
            [None, "", " \t ", "...", "null", text.strip()], text, 0.2
        )

    def _time(self) -> datetime | None:
        boundary_time = (
            self.pick(_BASE_TIMESTAMPS)
            + self.pick(_TIME_OFFSETS)
            + self.pick(_TIME_JITTER)
        )
        random_time = datetime(2015, 11, 1) + timedelta(
            hours=self.random.randrange(0, 1200, 8)
        )
        return self._sometimes([None, *[boundary_time] * 9], random_time, 0.5)

    def _item(self, id_link: int) -> tuple:
        scores = (
            self._sometimes(_SCORES, self.random.uniform(-1, 1)) for _ in range(2)
        )
        final_popularity = (
            self._sometimes(_POPULARITY, self.random.randrange(40)) for _ in PLATFORMS
        )
        text_fields = (
            self._text(),
            self._text(),
            self.pick(_SOURCES),
            self.pick(_TOPICS),
        )
        return (id_link, *text_fields, self._time(), *scores, *final_popularity)

    def _news(self) -> list[tuple]:
        rows = [self._item(FIRST_ID + i) for i in range(300)]
        duplicate_fields = (
            "Bank rates vote",
            "rates rates storm",
            "Wire",
            "economy",
            datetime(2016, 5, 1),
        )
        rows[200:] = [(row[0], *duplicate_fields, *row[6:]) for row in rows[200:]]
        for i, variant in enumerate([0, 0, 1, 2]):
            long_text = " ".join(
                [*(f"w{j}" for j in range(52 - variant)), f"own{variant}", "bank"]
            )
            rows[i] = (
                rows[i][0],
                long_text,
                long_text * 40,
                "Wire",
                None,
                *rows[i][5:],
            )
        return [*rows, self._item(-7), self._item(2**63 - 1)]

    def _id(self) -> int:
        return FIRST_ID + self.pick(
            [200, self.random.randrange(-3, 25), self.random.randrange(-3, 25)]
        )

    def _levels(self, n_slices: int = SLICE_COUNT) -> list[int | None]:
        start = self.pick([0, 0, 2, 30, 200])
        error_rate = self.pick([0, 0, 0.01, 0.3])
        popularity = 0
        series = []
        for i in range(n_slices):
            popularity += self.pick([0, 0, 0, 1, 9])
            series.append(
                self._sometimes(
                    [None, -1, -2, 0, 9000], -1 if i < start else popularity, error_rate
                )
            )
        return self._sometimes([[None] * n_slices, [0] * n_slices], series, 0.1)

    def _feedback(self) -> list[tuple]:
        platforms = [*PLATFORMS, "Other"]
        topics = ["economy", "economy", "health", "", "A/b", "007"]
        rows = [
            (self._id(), self.pick(platforms), self.pick(topics), *self._levels())
            for _ in range(90)
        ]
        return rows + rows[:8]

    def _feed(self) -> list[tuple]:
        rows = []
        for delivery_id in self.random.sample(range(1000), 70):
            revised_at = datetime(2016, 8, self.random.randint(1, 4))
            item = self._item(self._id())
            retracted = self.random.random() < 0.25
            payload = self._sometimes([(item[0], *[None] * 10)], item, 0.6 * retracted)
            rows.append(
                (delivery_id, revised_at, datetime(2016, 8, 5), retracted, *payload)
            )
        return rows + rows[:10]

    def _readings(self, news: list[tuple]) -> list[tuple]:
        publish_dates = {row[0]: row[5] for row in news}
        rows = []
        for reading_id in self.random.sample(range(10_000), 500):
            id_link = self._id()
            age = timedelta(
                minutes=self.pick([-20, 0, 7, 20, 40, 60, 61, 500, 2880, 3000])
            )
            read_at = (
                (publish_dates.get(id_link) or _BASE_TIMESTAMPS[0])
                + age
                + self.pick(_TIME_JITTER)
            )
            received_at = (
                read_at + self.pick(_TIME_OFFSETS[:4]) + self.pick(_TIME_JITTER)
            )
            popularity = self._sometimes(
                [None, -1, 0, 99, 100, 1000, 10_000], self.random.randrange(300)
            )
            rows.append(
                (
                    reading_id,
                    id_link,
                    self.pick(PLATFORMS),
                    read_at,
                    received_at,
                    popularity,
                )
            )
        return rows + rows[:40]

    def _news_records(self) -> list[tuple]:
        records = [("a/News.csv", NEWS_HEADER), ("a b+%/News.csv", NEWS_HEADER)]
        for id_link in range(150):
            fields = list(
                self._item(self._sometimes(["", "id-4", "5.02e+09", "7"], id_link, 0.2))
            )
            formatted_date = fields[5] and f"{fields[5]:%Y-%m-%d %H:%M:%S}"
            fields[5] = self._sometimes(
                ["2016-02-30 10:00:00", "1/2/2016 10:00"], formatted_date, 0.1
            )
            fields[6] = self._sometimes(
                ["0,25", "NA", "1e-3", "1e999", "1d", ".5"], fields[6], 0.2
            )
            fields[8] = self._sometimes(_RAW_NUMBERS, fields[8], 0.2)
            buffer = io.StringIO()
            writer = csv.writer(
                buffer, quoting=self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            )
            writer.writerow(
                self._sometimes([fields[:4], fields[:10], [*fields, None]], fields, 0.1)
            )
            path = self.pick(["a/News.csv", "a b+%/News.csv", "headless.txt"])
            records.append((path, buffer.getvalue().removesuffix("\r\n")))
        records += records[:12]
        return self.random.sample(
            [(i, *record) for i, record in enumerate(records)], len(records)
        )

    def _feedback_lines(self) -> list[tuple]:
        slice_counts = {
            "z/Facebook_Economy.csv": 144,
            "a/Facebook_Economy.csv": 144,
            "a b+%/Facebook_ECONOMY.csv": 72,
            "LinkedIn_Health.csv": 2,
            "a/GooglePlus_Fresh.csv": 150,
            "a/LinkedIn_Bare.csv": 0,
            "a/Preview_Economy.csv": 6,
            "a/xFacebook_Economy.csv": 6,
            "a/Facebook_Top10.csv": 6,
        }
        lines = [
            (path, ",".join(["IDLink", *["TS"] * n_slices]))
            for path, n_slices in slice_counts.items()
        ]
        for _ in range(120):
            path = self.pick(list(slice_counts))
            series, error_rate = self._levels(slice_counts[path]), self.pick(
                [0, 0, 0.02]
            )
            fields = [self._sometimes(["", "x", "5.000000003e+09"], self._id(), 0.15)]
            fields += [
                self._sometimes(_RAW_NUMBERS, "" if v is None else v, error_rate)
                for v in series
            ]
            fields = self._sometimes([fields[:-1], [*fields, ""]], fields, 0.1)
            lines.append((path, ",".join(map(str, fields))))
        lines += lines[:15]
        return self.random.sample(
            [(i, *line) for i, line in enumerate(lines)], len(lines)
        )
