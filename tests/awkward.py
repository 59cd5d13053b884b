"""Generate small edge-case tables in which every known data quality issue is common.

The data is skewed, with one hot key holding a third of the rows. All names, URLs and malformed
payloads are synthetic.
"""

import json
import random
from datetime import timedelta

from tests.model import FIELDS, key_of
from tests.support import START, write_tables

HOT_COMPANY_TITLE = ("Busy Ltd", "Courier")
COMPANIES = [
    None,
    "",
    "null",
    "a",
    "a_b",
    "A",
    " a",
    "Café",
    "Cafe\u0301",
    "x\u00a0 y",
    "🚀 Inc",
]
TITLES = [
    None,
    "",
    "null",
    "c",
    "b_c",
    "Cook",
    "cook",
    "Cok",
    "Cooks",
    "Co🚀k",
    "Coﬁk",
    "\n",
]
TITLES += [
    'say "hi"\\',
    "Head of Legal",
    "Head of  Legal ",
    "tab\t\x01\x1f\u2028",
    "long " * 60,
]
LEVELS = [0, 0, None, 1, 2, 2, 3, 3, 3, 5, 7, -1, 99]
URLS = [
    None,
    "",
    "https://h",
    "https://h/",
    "https://h/a b",
    "mailto:a@b.example",
    "h/%zz",
]
URLS += [
    "https://h/a%2Fb?q=1#f",
    "rel/é+%20x//",
    "https://h/[1]",
    "https://h/same",
    "same",
]

PAYLOADS = [
    None,
    b"",
    b" \t\r",
    b"null",
    b" null ",
    b"nullx",
    b"{}",
    b"[]",
    b"[{}]",
    b"12",
    b'"text"',
    b"true",
    b"{} {}",
    b"{},{}",
    b"{}]}",
    b"{,}",
    b'{"title":"x",}',
    b'{"title":"x""url":"y"}',
    b'{"title":"x"} trailing',
    b'{"title":"cut',
    b"{'title':'x'}",
    b"{title:1}",
    b"{1:2}",
    b'{"title":"\xff"}',
    b'{"title":"raw\ttab"}',
    b'{"title":"\\q"}',
    b'\xef\xbb\xbf{"title":"x"}',
    b'{"title":"x"/**/}',
    b'{"Title":"x"}',
    b'{"end":null}',
    b'{"salary":null,"title":[1]}',
    b'{"title":{"a":1}}',
    b'{"title":[],"title":"last"}',
    b'{"title":"first","title":null}',
    b'{"title":"first","title":"second"}',
    b'{"\\u0074itle":"\\ud83d\\ude80 \\"\\/\\n"}',
    b'{"title":1.50,"company":true,"url":-0,"uuid":1E+2}',
    b'{"title":":","company":"1:","url":"{","uuid":"null"}',
    b'{ "seniority" : "3" , "scraped_on" : "-007" }',
    b'{"seniority":3.9,"scraped_on":-3.9e1}',
    b'{"seniority":1e-400,"scraped_on":0e400}',
    b'{"seniority":1e400}',
    b'{"seniority":2147483647.9,"scraped_on":9223372036854775807}',
    b'{"seniority":-2147483648.5,"scraped_on":9007199254740993.5}',
    b'{"seniority":2147483648}',
    b'{"scraped_on":9223372036854775808}',
    b'{"seniority":"3.7"}',
    b'{"seniority":"+3"}',
    b'{"seniority":" 3"}',
    b'{"seniority":"3\\n"}',
    b'{"seniority":""}',
    b'{"seniority":true}',
    b'{"seniority":03}',
    b'{"seniority":NaN}',
    b'{"seniority":-Infinity}',
]


class EdgeCaseGenerator(random.Random):
    """Generate random rows over a three-day period that includes a Monday and a DST transition."""

    def time(self):
        hours = self.choice([0, 1, 23, 24, 25, 26, 27, 47, 48, 71])
        seconds = self.choice([0, 0, 1, 59, 60, 61, 120, 900, 3599])
        return START + timedelta(
            hours=hours, seconds=seconds, microseconds=self.randrange(2)
        )

    def names(self):
        pair = (self.choice(COMPANIES), self.choice(TITLES))
        return dict(
            zip(
                ("company", "title"),
                HOT_COMPANY_TITLE if self.random() < 1 / 3 else pair,
            )
        )

    def fields(self):
        valid_url = f"https://jobs.example/view/{self.randrange(400)}"
        return self.names() | {
            "location": self.choice([None, "", "Remote", "Oslo"]),
            "seniority": self.choice(LEVELS) if self.random() < 0.4 else 0,
            "scraped_on": self.choice([None, 0, 1_741_000_000, 1_741_000_000_000]),
            "url": self.choice(URLS) if self.random() < 0.3 else valid_url,
            "uuid": self.choice(
                [None, "", "https://h/same", *[f"u{self.randrange(500)}"] * 20]
            ),
        }

    def positions(self, count):
        return sorted(self.sample(range(-50, 950), count))

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 10)

    def cache_key(self):
        return key_of(self.names()) if self.random() < 0.95 else None

    def payload(self, fields):
        if self.random() < 0.25:
            return self.choice(PAYLOADS)
        sampled_fields = {
            name: fields[name] for name in self.sample(FIELDS, self.choice([6, 7, 7]))
        }
        separators = self.choice([(",", ":"), (", ", ": "), (" ,\t", " :")])
        return json.dumps(
            sampled_fields, ensure_ascii=self.random() < 0.5, separators=separators
        ).encode()

    def postings(self):
        records = self.with_repeats([self.fields() for _ in range(500)])
        self.shuffle(records)
        sequenced_records = zip(self.positions(len(records)), records)
        return [
            {"seq": seq, "produced_at": self.time(), **fields}
            for seq, fields in sequenced_records
        ]

    def cache_log(self):
        rows = []
        for seq in self.positions(350):
            value = self.fields() | {"seniority": self.choice(LEVELS)}
            key = key_of(value) if self.random() < 0.85 else self.cache_key()
            value = self.choices([value, None, dict.fromkeys(FIELDS)], [16, 3, 1])[0]
            rows.append(
                {
                    "seq": seq,
                    "written_at": self.time(),
                    "cache_key": key,
                    "posting": value,
                }
            )
        return self.with_repeats(rows)

    def cache_snapshot(self):
        keys = sorted(
            {key_of(self.names()) for _ in range(90)} - {"_".join(HOT_COMPANY_TITLE)}
        )
        ages = [
            timedelta(days=days, microseconds=offset_us)
            for days in (1, 31, 50)
            for offset_us in (0, 1)
        ]
        return [
            {
                "cache_key": key,
                "seniority": self.choice(LEVELS) or 0,
                "written_at": START - self.choice(ages),
            }
            for key in keys
        ]

    def feed(self, count, levels):
        return [
            {
                "seq": seq,
                "produced_at": self.time(),
                "feed_partition": self.choice([0, 0, 0, 1, 2, 8]),
                "record_key": self.cache_key(),
                "payload": self.payload(
                    self.fields() | {"seniority": self.choice(levels)}
                ),
            }
            for seq in self.positions(count)
        ]

    def cache_feed(self):
        records = self.feed(150, LEVELS)
        for record in self.sample(records, 25):
            record["payload"] = self.choice([None, b"null"])
        return records

    def bucket_files(self):
        def make_body():
            lines = [
                self.payload(self.fields()) or b"" for _ in range(self.randrange(1, 30))
            ]
            text = self.choice([b"\n", b"\r\n"]).join(lines).decode(errors="replace")
            return text + self.choice(["", "\n", "\n\n"])

        valid_line = '{"company":"a","title":"c","url":"x"}'
        bodies = [
            "",
            "",
            "\n",
            "\ufeff",
            f"\ufeff{valid_line}\n{valid_line}",
            f"{valid_line}\r{valid_line}\n",
        ]
        bodies = self.with_repeats(bodies + [make_body() for _ in range(16)]) + [
            valid_line,
            valid_line,
        ]
        path_prefixes = ["", "_hidden/.", "day=1/", "../", "a b/é%20*:"]
        files = [
            {
                "file_path": f"{self.choice(path_prefixes)}{i}.json",
                "landed_at": self.time(),
                "body": text,
            }
            for i, text in enumerate(bodies)
        ]
        return self.with_repeats(files)

    def service_calls(self):
        def make_items(make_fields):
            ids = [None, "", "a", "b", "c", "d"]
            count = self.choice([0, 1, 1, 1, 2, 5])
            return [{"uuid": self.choice(ids), **make_fields()} for _ in range(count)]

        def make_call(call_id):
            sent_at = self.time()
            succeeded = self.random() < (0.3 if sent_at.hour in (23, 0) else 0.85)
            responses = make_items(lambda: {"seniority": self.choice(LEVELS)})
            return {
                "call_id": call_id,
                "sent_at": sent_at,
                "worker": self.choice(["w1", "w1", "W1", ""]),
                "status": "OK" if succeeded else self.choice(["ok", "UNAVAILABLE"]),
                "duration_ms": self.choice([None, 0, self.randrange(900), 30_000]),
                "requests": make_items(self.names),
                "responses": responses if self.random() < 0.9 else None,
            }

        return self.with_repeats(
            [make_call(call_id) for call_id in self.positions(400)]
        )

    def output_receipts(self, postings):
        delays_us = [
            -60_000_001,
            -60_000_000,
            -5,
            0,
            900,
            2_000_000,
            60_000_000,
            60_000_001,
        ]
        receipts = [
            {
                "posting_seq": row["seq"] + (self.random() < 0.05) * 5_000,
                "acked_at": row["produced_at"]
                + timedelta(microseconds=self.choice(delays_us)),
                "status": self.choice(["ok", "ok", "ok", "OK", "timeout"]),
            }
            for row in self.choices(postings, k=600) + postings[:1] * 300
        ]
        return self.with_repeats(receipts)

    def reviewed_titles(self):
        titles = self.choices(TITLES[1:], k=60)
        return [{"title": title, "seniority": self.choice(LEVELS)} for title in titles]

    def orders(self):
        customer_keys = [None, 0, -13, -3, 7, 7, 7, 26, 2**40 + 1]
        return [
            {"o_orderkey": key, "o_custkey": self.choice(customer_keys)}
            for key in self.positions(60)
        ]


def write_edge_case_tables(output_dir, seed=1):
    """Write all tables with their rows shuffled and return the output directory."""
    generator = EdgeCaseGenerator(seed)
    postings = generator.postings()
    tables = {
        "postings": postings,
        "posting_feed": generator.feed(400, [0] * 20 + LEVELS),
        "bucket_files": generator.bucket_files(),
        "cache_log": generator.cache_log(),
        "cache_feed": generator.cache_feed(),
        "cache_snapshot": generator.cache_snapshot(),
        "service_calls": generator.service_calls(),
        "output_receipts": generator.output_receipts(postings),
        "reviewed_titles": generator.reviewed_titles(),
        "orders": generator.orders(),
    }
    shuffled_tables = {
        name: generator.sample(rows, len(rows)) for name, rows in tables.items()
    }
    return write_tables(output_dir, **shuffled_tables)
