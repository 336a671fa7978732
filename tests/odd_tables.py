"""Small input tables covering edge cases. All names, addresses and corrupt lines are synthetic.

Keys are skewed, with a third of the rows sharing one client, purchase ID or email. Amounts include half cents and
extreme values, text includes padding, quotes and non-BMP characters, and CSV files are malformed in various ways.
"""

import random
from datetime import datetime, timedelta

from tests.support import write_tables
from tillhouse.schemas import CLIENT_COLUMNS, PURCHASE_COLUMNS

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    "",
    "Tous",
    "Unknown",
    "Lamp",
    "lamp",
    "Lámp",
    "La\u0301mp",
    "\uffee",
    "\U0001f4a1",
    'a,"b"\\',
    "x" * 3000,
]
RAW_TEXTS = [
    *TEXTS,
    None,
    "NA",
    " NA",
    " ",
    "\tLamp\u00a0",
    "\u3000Lamp\u2028",
    "\x1fLamp",
    "\u200bLamp",
    "~",
]
RAW_IDS = [
    None,
    "",
    "null",
    " ",
    "x7",
    "007",
    "7.0",
    "7.9",
    "+8.",
    "-3",
    "-0.5",
    ".5",
    "1e3",
    "٧",
    " 9\n",
    "9" * 19,
]
RAW_DATES = [
    *(
        None,
        "NaN",
        " ",
        "2024",
        "2023-07",
        "2023-02-30",
        "2024-02-29",
        "2023-2-3",
        "0000-01-01",
        "1582-10-10",
    ),
    *(
        "2025-01-01",
        "2025-01-01 00:00:01",
        "2024-03-01 24:00:00",
        "2024-03-01T23:59:59",
        "2024-03-01 23:59:60",
    ),
    *(
        "2024-09-08 00:30:00",
        "\u00a02024-05-05\n",
        "05/06/2024",
        "31/02/2023",
        "2024/06/05",
        "20240605",
        "9999-12-31",
    ),
]
RAW_AMOUNTS = [
    *(
        None,
        "#N/A",
        " ",
        "0",
        "-0.0",
        "-5.005",
        "1e2",
        ".5",
        "5.",
        "+7.25",
        " 12.50\t",
        "1.5f",
        "0x10",
        "1,5",
    ),
    *(
        "inf",
        "NAN",
        "1e14",
        "-1e14",
        "9e999",
        "99999999999.99",
        "0.00005",
        "10.00005",
        "1e-9",
        "5000",
    ),
]
RAW_EMAILS = [
    None,
    "N/A",
    " ",
    "a@b",
    "a b@c.test",
    " MIXED@Case.TEST\n",
    "mixed@case.test",
    "é@c.test",
    "a@c.test\nb",
]
CLIENT_IDS = [-3, 0, *range(1, 700), 2**53 + 1, 2**53 + 2]
MALFORMED_LINES = [
    *("", ",", ",,,,", '"",,"",,', "\x00,\\,,,"),
    *('1,"open,c,d,e', '1,a"b,c,d,e', '1,"a"b,c,d,e', '1, "a",c,d,e'),
]


def write_edge_case_tables(output_dir):
    generator = _RandomDataGenerator(20)
    raw_clients = generator.raw_clients(1200)
    raw_purchases = generator.raw_purchases(4000)
    return write_tables(
        output_dir,
        source_lines=generator.source_lines(raw_clients[:500], raw_purchases[:1500]),
        bronze_clients=generator.landed(raw_clients),
        bronze_purchases=generator.landed(raw_purchases),
        client_accounts=generator.accounts(),
        purchases=generator.purchases(4000),
        purchase_deliveries=generator.deliveries(900),
        lookup_requests=generator.requests(600),
        client_searches=generator.searches(80),
        load_results=generator.loads(200),
        mended_clients=generator.mends(
            generator.raw_clients(1800), 3 * len(raw_clients)
        ),
        mended_purchases=generator.mends(
            generator.raw_purchases(3000), 3 * len(raw_purchases)
        ),
    )


class _RandomDataGenerator(random.Random):
    def sometimes(self, edge_cases, default, share=0.08):
        return self.choice(edge_cases) if self.random() < share else default

    def hot(self, hot_value, values):
        return self.sometimes([hot_value], self.choice(values), share=1 / 3)

    def moment(self):
        day = datetime(2022, 1, 1) + timedelta(days=self.randrange(1096))
        return self.sometimes(
            [day + timedelta(seconds=self.randrange(86400))], day, share=0.3
        )

    def amount(self):
        return self.sometimes(
            [10.0, 10.01, 0.005, 2.675, 1.00005, 3.14159],
            self.randrange(1, 20000) / 100,
            0.2,
        )

    def raw_clients(self, count):
        chained_duplicates = [
            (str(1000 + i // 2), "Chain", f"c{(i + 1) // 2}@c.test", "2022-01-01", "UK")
            for i in range(200)
        ]
        return chained_duplicates + [
            (
                self.sometimes(RAW_IDS, str(self.choice(CLIENT_IDS))),
                self.choice(RAW_TEXTS),
                self.sometimes(
                    RAW_EMAILS,
                    self.hot("none@c.test", [f"u{self.randrange(3000)}@c.test"]),
                ),
                self.sometimes(RAW_DATES, str(self.moment())),
                self.choice(RAW_TEXTS),
            )
            for _ in range(count)
        ]

    def raw_purchases(self, count):
        rows = [
            (
                self.sometimes(RAW_IDS, str(self.hot(5, range(2 * count)))),
                self.sometimes(
                    RAW_IDS, str(self.hot(1000, [*CLIENT_IDS, *range(1000, 1200)]))
                ),
                self.sometimes(RAW_DATES, str(self.moment())),
                self.sometimes(RAW_AMOUNTS, str(self.amount())),
                self.choice(RAW_TEXTS),
            )
            for _ in range(count)
        ]
        return rows + self.sample(rows, 100)

    def landed(self, records):
        seqs = self.sample(range(-50, 3 * len(records)), len(records))
        seqs[0] = -51
        return [(seq, *record, self.moment()) for seq, record in zip(seqs, records)]

    def mends(self, records, seq_limit):
        seqs = [self.sometimes([None], self.hot(12, range(seq_limit))) for _ in records]
        return [
            (correction_id, seq, *record, self.moment())
            for correction_id, (seq, record) in enumerate(zip(seqs, records))
        ]

    def source_lines(self, clients, purchases):
        files = {
            ("clients", -2): self.csv_file(
                CLIENT_COLUMNS, CLIENT_COLUMNS, clients[:250]
            ),
            ("clients", 10): self.csv_file(
                ["channel", *CLIENT_COLUMNS[::-1], "name", "channel"],
                CLIENT_COLUMNS,
                clients,
            ),
            ("clients", 9): self.csv_file(
                CLIENT_COLUMNS[:4], CLIENT_COLUMNS, clients[300:], quote_all=True
            ),
            ("clients", 3): ['client_id,"name', "1,Ada"],
            ("clients", 4): ["", "alone", "1,2"],
            ("purchases", 10): self.csv_file(
                PURCHASE_COLUMNS, PURCHASE_COLUMNS, purchases[:1000]
            ),
            ("purchases", 2**40): self.csv_file(
                [*PURCHASE_COLUMNS[::-1], ""], PURCHASE_COLUMNS, purchases[900:], True
            ),
            ("purchases", 11): [",".join(PURCHASE_COLUMNS)],
            ("Clients", 10): self.csv_file(CLIENT_COLUMNS, CLIENT_COLUMNS, clients[:5]),
            ("a/b =%2F*", 1): [
                "n,x,d,mixed,none",
                "1,1.5,2024-01-01,1,",
                " +2 ,7,2024-01-01T10:00:00,2024-01-01,NA",
            ],
            ("007", 1): ["big,both", "123456789012345678,123456789012345678", "1,1.5"],
            ("", 1): ["only"],
        }
        lines = [
            (file_id, dataset, text)
            for (dataset, file_id), texts in files.items()
            for text in texts
        ]
        numbered_lines = [(3 * index - 100, *line) for index, line in enumerate(lines)]
        return self.sample(numbered_lines, len(numbered_lines))

    def csv_file(self, header, columns, records, quote_all=False):
        def format_field(value):
            text = (value or "").replace("\n", " ")
            return (
                '"' + text.replace('"', '""') + '"'
                if quote_all or '"' in text or "," in text
                else text
            )

        lines = [",".join(map(format_field, header))]
        for record in records:
            values = dict(zip(columns, record))
            lines.append(
                ",".join(format_field(values.get(name, "web")) for name in header)
            )
            if self.random() < 0.05:
                lines.append(
                    self.choice(
                        [
                            *MALFORMED_LINES,
                            lines[0],
                            lines[-1],
                            lines[-1][:9],
                            lines[-1] + ",more",
                        ]
                    )
                )
        return lines

    def accounts(self):
        def generate_email():
            local_part = "".join(self.choices("ab\U0001f4a1", k=self.randrange(12)))
            return self.sometimes(
                ["", "a", "b", "ab"],
                local_part + self.choice(["@c.test", "@c.tst"]),
                share=0.01,
            )

        ids = [*CLIENT_IDS[:-1], *range(5000, 5600)]
        return [
            (
                client_id,
                self.choice(TEXTS),
                generate_email(),
                self.moment(),
                self.hot("UK", TEXTS),
            )
            for client_id in ids
        ]

    def purchases(self, count):
        edge_case_dates = [
            datetime(2020, 2, 29, 23, 59, 59, 999999),
            datetime(2024, 9, 8),
            datetime(2025, 3, 1),
        ]
        return [
            (
                purchase_id,
                self.hot(7, CLIENT_IDS),
                self.sometimes(
                    edge_case_dates,
                    self.hot(datetime(2024, 7, 1), [self.moment()]),
                    share=0.01,
                ),
                self.sometimes(
                    [123456789012.34, 1e-7],
                    self.hot(10.0, [self.amount()]),
                    share=0.005,
                ),
                self.hot("Lamp", TEXTS),
            )
            for purchase_id in self.sample(range(-10, 3 * count), count)
        ]

    def deliveries(self, count):
        rows = [
            (
                delivery_id,
                self.sometimes([None], self.hot(20000, range(11500, 12500))),
                self.sometimes([None, -99], self.hot(7, CLIENT_IDS)),
                self.sometimes(
                    [
                        None,
                        datetime(2025, 1, 1),
                        datetime(2025, 1, 2),
                        datetime(2019, 5, 5),
                    ],
                    self.moment(),
                ),
                self.sometimes(
                    [None, NAN, INFINITY, -INFINITY, 0.0, -1.0, 1e14, 9000.0],
                    self.amount(),
                    share=0.2,
                ),
                self.choice(RAW_TEXTS),
                self.moment(),
            )
            for delivery_id in range(count)
        ]
        return rows + [self.hot(rows[5], rows) for _ in range(count)]

    def requests(self, count):
        routes = ["client", "product", "month", "Client"]
        months = [None, "2024-03", "2024-3", " 2024-03", "1999-01"]
        rows = [
            (
                request_id,
                self.choice(routes),
                self.hot(7, [None, *CLIENT_IDS]),
                self.choice(RAW_TEXTS),
                self.choice(months),
            )
            for request_id in range(count)
        ]
        return rows + rows[:100]

    def searches(self, count):
        return [
            (
                search_id,
                self.choice([None, "", "UK", "UK", "uk", "Tous", " UK"]),
                self.choice([None, None, 0.0, 10.01, 200.0, -INFINITY, INFINITY]),
                self.choice([None, 0, 1, 7, 1000, 1001]),
                self.choice([None, 0, 3, 100, 640, -1, 2**31 - 1]),
            )
            for search_id in range(count)
        ]

    def loads(self, count):
        return [
            (
                load_id,
                load_id // 10,
                self.choice(["clients", "products", "monthly_sales", "Clients"]),
                self.moment(),
                self.sometimes([None], self.randrange(2**33), share=0.2),
                self.sometimes(
                    [None, NAN, INFINITY],
                    self.choice([0.335, 1.005, 0.1, 2.675]),
                    share=0.2,
                ),
            )
            for load_id in range(count)
        ]
