"""Edge-case rows for every input table. All data, including the corrupted files, is synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.sources.tables import TABLES
from tests.support.spark import INF, NAN

FIRST_ID = 1_000_000
HOT = "HOT"

# Start date and number of consecutive days per symbol. The ranges start before, around and after
# the training cutoff, and extend past both ends of the trading calendar.
HISTORIES = {
    HOT: (date(2023, 11, 1), 160),
    "hot": (date(2024, 3, 1), 3),
    " HOT ": (date(2023, 12, 1), 60),
    "": (date(2023, 12, 10), 45),
    'A,"B"\\': (date(2023, 8, 20), 170),
    "TWO\nLINES": (date(2024, 3, 20), 24),
    "Ø😀": (date(2024, 2, 1), 68),
    "FOURTEEN": (date(2023, 12, 25), 14),
    "FIFTEEN": (date(2023, 12, 18), 15),
    "FLAT": (date(2023, 11, 20), 90),
    "ANCIENT": (date(2018, 10, 1), 30),
    "YEAR_END": (date(2024, 11, 25), 30),
    "BEYOND": (date(2024, 12, 20), 25),
}
CLEAN_SYMBOLS = {"FOURTEEN", "FIFTEEN", "FLAT"}
SYMBOLS = [*HISTORIES, *[HOT] * 8, "UNSTORED", None]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -3.5, 5000.0]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-1-5",
    "2024-02-30",
    "2024-01-05 ",
    "2024-01-05\n",
    "0000-01-01",
]

EDGE_CASE_DOWNLOADS = [
    None,
    "",
    "\n2024-01-02,1,2,0.5,1.5,1.4,10",
    "<html>\n<body>Too many requests</body>\n</html>",
    "Date\r\n2024-01-02,1,2,0.5,1.5,1.4,10\r\n\r\n2024-01-02,-1,2.,.5,1e3,x,-7\r\n",
    "Date\n2024-01-03, 1,+2,NaN,,,9223372036854775808\n2024-01-04,1,1,1,1,1,1.0\n2024-01-05,1,1",
    "Date\n2024/01/08,1,1,1,1,1,1\n2024-01-08,1,1,1,1,1,1,1\n 2024-01-08,1,1,1,1,1,1\n,,,,,,\n",
]
EDGE_CASE_REPORTS = [
    None,
    "",
    "[]",
    "null",
    '{"date": "2023-12-15"}',
    '[{"date": "2023-12-15"}, null]',
    '[{"date": "2023-12-15"}, 7]',
    '[{"date": "2023-12-15"}] and more',
    '[{"date": "2023-12-15"}]]',
    '[{"date": "2023-12-15"}], []',
    '[{"date": "2023-12-15"}, {"date": "2024-01-03"',
    "[{'date': '2023-12-15'}]",
]
REPORT_DAYS = [
    "2023-12-14",
    "2023-12-15",
    "2024-01-03",
    "2023-12-15 ",
    "2024-1-3",
    None,
]
REPORT_SYMBOLS = [HOT, " HOT ", "", "Ø😀"]


def copy_with_edge_case_rows(source_dir, target_dir):
    """Copy the input tables to ``target_dir``, appending edge-case rows to each."""
    generator = _EdgeCaseRowGenerator()
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row)) for row in getattr(generator, name)()
        ]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )


class _EdgeCaseRowGenerator:
    """Generate edge-case rows. Each public method is named after the table it populates."""

    def __init__(self):
        self._random = random.Random(7)
        self._pick = self._random.choice
        self._values = {}

    def stored_bars(self):
        rows = []
        for symbol, (start_date, num_days) in HISTORIES.items():
            for day in (
                start_date + timedelta(days=offset) for offset in range(num_days)
            ):
                num_versions = (
                    1 if symbol in CLEAN_SYMBOLS else self._pick([0, *[1] * 12, 2, 4])
                )
                rows += [
                    (symbol, str(day), *self._bar(symbol, day))
                    for _ in range(num_versions)
                ]
        for symbol in (HOT, "UNDATED"):
            rows += [
                (symbol, date_str, *self._bar(symbol, None))
                for date_str in EDGE_CASE_DATES
            ]
        rows += [(None, "2024-01-05", *self._bar(None, None))] * 2
        return [
            (bar_id, {"oid": f"{bar_id:024x}"}, *row)
            for bar_id, *row in self._numbered(rows)
        ]

    def vendor_quotes(self):
        rows = []
        for _ in range(600):
            symbol, day = self._pick(SYMBOLS), self._day()
            time_of_day = self._pick([time(), time(), time(11), time(0, 0, 0, 1)])
            quoted_at = self._odd(datetime.combine(day, time_of_day), [None])
            *prices, volume = self._bar(symbol, day)
            rows.append((symbol, quoted_at, *prices, 1.0, volume, self._after(day)))
        rows_with_ids = self._numbered(rows)
        return rows_with_ids + self._random.choices(rows_with_ids, k=60)

    def quote_files(self):
        files = [(symbol, body) for body in EDGE_CASE_DOWNLOADS for symbol in (HOT, "")]
        return self._numbered(
            [(symbol, self._after(self._day()), body) for symbol, body in files]
        )

    def watchlist(self):
        return [(symbol, None) for symbol in [*SYMBOLS, "UNKNOWN"] if symbol != "FLAT"]

    def trading_days(self):
        return []

    def score_log(self):
        rows = []
        for _ in range(600):
            day = self._day()
            close = self._odd(self._price())
            prediction = self._odd(self._price() + 0.0625)
            key = (
                self._pick("abé"),
                self._pick(SYMBOLS),
                self._odd(str(day), EDGE_CASE_DATES),
            )
            rows.append((*key, close, prediction, self._after(day)))
        for model in "ba":
            days = [date(2024, 2, day_number) for day_number in range(1, 4)]
            rows += [
                (model, "TIED", str(day), 0.1, day.day / 7, self._after(day))
                for day in days
            ]
        return self._numbered(rows)

    def forecast_log(self):
        rows = []
        for _ in range(150):
            symbol = self._pick(SYMBOLS)
            origin_date = self._day()
            issued_at = self._after(origin_date)
            for horizon in range(-1, self._pick([1, 4])):
                date_str = self._odd(
                    str(origin_date + timedelta(days=horizon)), EDGE_CASE_DATES
                )
                rows.append(
                    (symbol, origin_date, date_str, self._odd(self._price()), issued_at)
                )
        return self._numbered(rows)

    def report_files(self):
        prices_by_file = {
            "predictions.json": [
                "1,234.568",
                "-0.500",
                "7",
                "1e3",
                " 1.0",
                "",
                "n/a",
                None,
            ],
            "forecasts.json": [1234.568, -0.5, 7, 1e-7, "12.5", True, [1], None],
        }
        files = []
        for name, prices in prices_by_file.items():
            files += [
                (f"BROKEN_{i}", name, body) for i, body in enumerate(EDGE_CASE_REPORTS)
            ]
            for symbol in REPORT_SYMBOLS * 2:
                entries = [self._entry(prices) for _ in range(12)]
                files.append(
                    (symbol, name, json.dumps(entries, indent=self._pick([None, 2])))
                )
        files.append((HOT, "Predictions.json", "[]"))
        written_at = datetime(2023, 12, 31)
        return self._numbered(
            [(symbol, name, written_at, body) for symbol, name, body in files]
        )

    def lookup_requests(self):
        corrupt_report_symbols = [f"BROKEN_{i}" for i in range(len(EDGE_CASE_REPORTS))]
        requests = self._numbered(
            [
                (endpoint, symbol, day, datetime(2024, 1, 1))
                for endpoint in ("prediction", "forecast", "Forecast", None)
                for symbol in [
                    *REPORT_SYMBOLS,
                    *corrupt_report_symbols,
                    "UNKNOWN",
                    None,
                ]
                for day in REPORT_DAYS
            ]
        )
        return requests + requests[:40]

    def traded_bars(self):
        return [(bar_id, *row) for bar_id, _, *row in self.stored_bars()]

    def corporate_actions(self):
        rows = []
        for _ in range(200):
            day = self._day()
            kind = self._pick([*["split", "payout"] * 4, "Split", None])
            value = self._pick([2.0, 0.5, 1.25, 0.1, 10.0, 50.0, None, NAN, -1.0])
            rows.append(
                (
                    self._pick(SYMBOLS),
                    self._odd(day, [None]),
                    kind,
                    value,
                    self._after(day),
                )
            )
        return self._numbered(rows)

    def _numbered(self, rows):
        """Prepend a unique ID to each row. The IDs are non-contiguous and unordered."""
        ids = self._random.sample(range(FIRST_ID, 2 * FIRST_ID), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def _odd(self, value, edge_cases=EDGE_CASE_NUMBERS):
        return self._pick(edge_cases) if self._random.random() < 0.04 else value

    def _price(self):
        return round(self._random.uniform(48, 52), 2)

    def _day(self):
        end_date = self._pick([date(2024, 4, 14), date(2024, 3, 12), date(2024, 1, 5)])
        return end_date - timedelta(days=self._random.randrange(16))

    def _after(self, day):
        """Return a random timestamp on or after ``day``.

        Times include the morning run, one microsecond after it, and the hour skipped by DST.
        """
        time_of_day = self._pick(
            [time(8, 43), time(8, 43, 0, 1), time(2, 30), time(18)]
        )
        return datetime.combine(
            day + timedelta(days=self._pick([0, 0, 1, 3])), time_of_day
        )

    def _bar(self, symbol, day):
        """Return OHLCV values, with a 50% chance of duplicating the bar's previous version."""
        if symbol == "FLAT":
            return 0.1, 0.1, 0.1, 0.1, 0
        if (symbol, day) not in self._values or self._random.random() < 0.5:
            close = self._price()
            prices = [
                self._odd(price) for price in (close + 0.1, close + 1, close - 1, close)
            ]
            self._values[symbol, day] = *prices, self._odd(
                16_777_217, [None, 0, -1, 2**40]
            )
        return self._values[symbol, day]

    def _entry(self, prices):
        fields = {
            "real_close": self._pick(prices),
            "date": self._pick(REPORT_DAYS),
            "predicted_close": self._pick(prices),
            "note": {"date": "2023-12-15"},
        }
        return {
            name: value for name, value in fields.items() if self._random.random() < 0.9
        }
