"""Random library data with frequent key collisions: low cardinality, skew and boundary values.

All data is synthetic, including the personal details and the corrupted text.
"""

import random
from datetime import date, timedelta

from tests.support import (
    timestamp_at,
    book,
    copy,
    day,
    edition,
    loan,
    post,
    make_request,
    user,
    make_visit,
)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
WORDS = ["sol", "Sol", "sol\t", "só l", "ñu", "Ã±u", "ｚ", "\U0001f4da"]
TOWNS = [
    ("Alba", "Norte"),
    ("Alba", "Sur"),
    ("Brea", "Norte"),
    ("Cea", "Sur"),
    ("cea", "Este"),
]
DAYS_OUT = [-1, 0, 1, 14, 15, 200]
RETURN_HOURS = ["00", " 11", "24"]
MALFORMED_VALUES = [
    None,
    "",
    "   ",
    "\t",
    "x" * 201,
    "12\n",
    "+5",
    "١٢",
    "1234567890",
    "31/02/2024",
]


def generate_dense_tables(seed, n_requests=400):
    return _LibraryGenerator(random.Random(seed)).tables(n_requests)


class _LibraryGenerator:
    def __init__(self, rng):
        self.rng, self.pick = rng, rng.choice
        self.users = [f"U{n}" for n in range(40)]
        self.signatures = [f"{self.pick('Cc')}{n}" for n in range(70)] + WORDS[-2:]
        self.isbns = [f"I{n}" for n in range(40)]
        self.titles = [f"{word} {n}" for word in WORDS for n in range(4)]

    def tables(self, n_requests):
        copies = [
            self.copy(signature) for signature in self.signatures[:-4] + WORDS[-2:]
        ]
        loans = _deduplicate_by_loan_key(self.loan() for _ in range(500))
        return {
            "raw_catalog": self.feed(self.catalog_row, 260),
            "raw_busstops": self.feed(self.stop_row, 400, spoil=0.002)
            + self.side_routes(),
            "raw_loans": self.feed(lambda: self.loan_row(loans), 400),
            "books": [
                self.book(title, author) for title in self.titles for author in "AB"
            ][2:],
            "editions": [
                self.edition(isbn) for isbn in self.isbns[:3] + self.isbns[4:-3]
            ],
            "copies": copies,
            "users": [self.user(user_id) for user_id in self.users[:-2]],
            "loans": loans,
            "posts": _deduplicate_by_loan_key(self.post(loans) for _ in range(90)),
            "desk_requests": self.log(self.requests(n_requests, loans, copies)),
            "new_posts": self.log([self.submission(n, loans) for n in range(200)]),
            "copy_changes": self.log([self.change(n) for n in range(400)]),
        }

    def chance(self, probability):
        return self.rng.random() < probability

    def skewed(self, values):
        return values[0] if self.chance(1 / 3) else self.pick(values)

    def maybe(self, value, null_rate=0.05):
        return None if self.chance(null_rate) else value

    def moment(self, offset):
        midnight = timestamp_at(offset, 0)
        after_midnight = timestamp_at(offset, 0, microsecond=1)
        return self.pick(
            [
                midnight,
                after_midnight,
                timestamp_at(offset, 10),
                timestamp_at(offset, 23),
            ]
        )

    def log(self, records):
        with_duplicates = records + self.rng.sample(records, len(records) // 10)
        return self.rng.sample(with_duplicates, len(with_duplicates))

    def feed(self, make_row, n_rows, spoil=0.02):
        def add_noise(value):
            if self.chance(spoil):
                return self.pick(MALFORMED_VALUES)
            return f" {value}  " if value and self.chance(0.2) else value

        return self.log(
            [{k: add_noise(v) for k, v in make_row().items()} for _ in range(n_rows)]
        )

    def book(self, title, author):
        return book(
            title,
            author,
            alt_title=self.maybe(self.pick([*self.titles, "other"]), 0.3),
            awards=self.pick([None, "Prize", f"Prize {title}", "L" * 101 + title]),
            topic=self.pick([None, "sea", "land"]),
            pub_date=self.pick([None, 1999, 2019, 2020]),
            content_notes=self.pick(
                [None, "", "?!", "waves and salt", "fields and hay"]
            ),
        )

    def edition(self, isbn):
        alt_languages = [
            None,
            "",
            "en",
            "eng",
            "engfrege",
            "engfreger",
            "spaengfreita",
            "📚📚📚 \n x",
        ]
        return edition(
            isbn,
            self.pick(self.titles),
            author=self.skewed("AB"),
            main_language=self.pick(["spa", "Spanish", "es", ""]),
            alt_languages=self.pick(alt_languages),
        )

    def copy(self, signature):
        return copy(
            signature,
            self.skewed(self.isbns[:22]),
            copy_condition=self.pick("NGGWVDx"),
            remarks=self.pick([None, "old"]),
            deregistered=self.maybe(timestamp_at(-90), 0.85),
        )

    def user(self, user_id):
        town, province = self.pick([*TOWNS * 4, ("Nowhere", "Sur")])
        return user(
            user_id,
            town=town,
            province=province,
            id_card=self.pick(["", f"ID{self.rng.randrange(60)}"]),
            phone=99999990 + self.rng.randrange(90),
            email=self.pick(
                [None, "", f"{self.pick('aAñÑ')}{self.rng.randrange(4)}@mail.example"]
            ),
            user_type="P" if user_id == "U0" else self.pick("PPPPPLl"),
            ban_up2=self.maybe(day(self.pick([-1, 0, 14, 40])), 0.75),
        )

    def loan(self):
        is_open = self.chance(0.13)
        recent = [-15, -14, -1, 0, 0, 1, 14, 15, 28]
        offset = self.pick(
            recent if is_open else [*recent, -400, -368, -367, -200, -130, -60]
        )
        town, province = self.skewed(TOWNS)
        return loan(
            (
                self.pick(self.signatures[:60])
                if is_open
                else self.skewed(self.signatures[:60])
            ),
            self.pick(self.users) if is_open else self.skewed(self.users),
            day(offset),
            town=town,
            province=province,
            loan_type=self.pick("LLRRRX" if is_open else "LLLLLRX"),
            loan_minute=self.pick([0, 600, 601, 3000, -5]),
            returned_at=None if is_open else self.moment(offset + self.pick(DAYS_OUT)),
        )

    def post(self, loans):
        loan_record = self.pick(loans[:150])
        return post(
            loan_record["signature"],
            loan_record["user_id"] if self.chance(0.9) else self.pick(self.users),
            loan_record["stopdate"],
            post_date=self.moment(
                (loan_record["stopdate"] - day()).days + self.pick([0, 3, 3])
            ),
            post_text=self.pick([*WORDS, " ", "📚" * 2000]),
            likes=self.pick([0, 0, 3, -3, 9999999]),
            dislikes=self.pick([0, 3]),
        )

    def submission(self, n, loans):
        overrides = [
            {"post_text": ""},
            {"post_text": "x" * 2001},
            {"likes": -(2**31)},
            *[{}] * 20,
        ]
        values = self.post(loans) | self.pick(overrides)
        return {
            "submission_id": n,
            **{k: self.maybe(v, 0.02) for k, v in values.items()},
        }

    def change(self, n):
        return {
            "change_id": n - 50,
            "changed_at": self.moment(self.pick([0, 1, 14, 15, 28])),
            "signature": self.skewed(self.signatures),
            "copy_condition": self.pick([None, None, *"NGWVDDD", "d", "", "DD"]),
            "remarks": self.pick(
                [None, None, None, "", f"note {n}", "📚" * 20, "x" * 21]
            ),
        }

    def requests(self, n_requests, loans, copies):
        records = []
        pickups = [
            row for row in loans if row["loan_type"] == "R" and not row["returned_at"]
        ]
        days = [0, 1, 14, 15, 28, 29, 42]
        for n in range(n_requests):
            offset = (
                days[n * len(days) // n_requests]
                if self.chance(0.8)
                else self.pick(days)
            )
            kind = self.pick(
                ["checkout"] * 4 + ["reserve"] * 2 + ["return"] * 4 + ["renew"]
            )
            signature, user_id = self.skewed(self.signatures), self.skewed(self.users)
            isbn, pickup_date = self.skewed(self.isbns[:25]), day(
                self.pick([-60, -14, *days])
            )
            if kind == "reserve":
                candidates = sorted(
                    row["signature"] for row in copies if row["isbn"] == isbn
                )
                pickups += [
                    loan(candidate, user_id, pickup_date)
                    for candidate in candidates[:2]
                ]
            elif kind == "checkout" and self.chance(0.35):
                reservation = self.pick(pickups)
                signature, user_id = reservation["signature"], reservation["user_id"]
                offset = (reservation["stopdate"] - day()).days
            values = dict(
                user_id=user_id, signature=signature, isbn=isbn, pickup_date=pickup_date
            )
            values = {name: self.maybe(value, 0.04) for name, value in values.items()}
            records.append(
                make_request(
                    2**53 + 3 * n, kind, requested_at=self.moment(offset), **values
                )
            )
        return records

    def catalog_row(self):
        n = self.skewed(range(len(self.isbns)))
        return {
            "title": self.titles[n % len(self.titles)],
            "main_author": self.pick("AAAAAAAB"),
            "pub_date": self.pick(["1999", "999", "0999", "-5", "2001", None]),
            "topic": self.pick([None, *WORDS]),
            "awards": self.pick([None, "Prize", f"Prize {self.pick(self.titles)}"]),
            "other_authors": self.pick([None, "X; Y", "Z"]),
            "mention_authors": self.pick([None, *WORDS]),
            "isbn": self.isbns[n],
            "main_language": self.pick([None, None, "spa", "Tamil"]),
            "national_lib_id": f"N-I{n + self.chance(0.05) * self.pick([-1, 1])}",
            "signature": self.pick(
                [self.signatures[n], f"N{n}", f"M{self.rng.randrange(300)}"]
            ),
        }

    def stop_row(self):
        n = self.rng.randrange(len(TOWNS))
        offset = self.pick(range(-16, 58))
        stopdate = day(
            self.pick([offset, offset // 14 * 14, offset // 14 * 14 + 1, -60, -200])
        )
        return make_visit(
            town=TOWNS[n][0],
            province=TOWNS[n][1],
            population=str(498 + n),
            has_library=self.pick("NNNNYy"),
            route_id=f"R{n}",
            plate=f"BUS{n}",
            lib_passport=f"P{n}",
            lib_birthdate=["29-02-1970", "1-1-1960"][n % 2],
            last_itv=self.pick(
                ["1.2.2024 // 09:00:00", "10.01.2024  //  23:59:59", "01.03.2024"]
            ),
            cont_end=[None, "17.03.2025"][n % 2],
        ) | {
            "stopdate": self.pick(
                [f"{stopdate:%d-%m-%Y}", _format_unpadded_date(stopdate, "-")]
            )
        }

    @staticmethod
    def side_routes():
        return [
            make_visit(
                town="Dea",
                population="20",
                route_id="R7",
                plate="BUS7",
                lib_passport="P7",
            ),
            make_visit(
                town="Dea",
                population="21",
                route_id="R7",
                plate="BUS8",
                lib_passport="P7",
            ),
            make_visit(
                day(-60), town="Era", route_id="R8", plate="BUS4", lib_passport="P8"
            ),
            make_visit(
                town=None,
                route_id="R9",
                plate=None,
                lib_passport=None,
                lib_phone="99999999",
            ),
            make_visit(
                date(1582, 10, 10),
                town="Foz",
                lib_passport="P9",
                lib_birthdate="30-02-1970",
            ),
            make_visit(day(98), town="Foz", lib_passport="P10", lib_birthdate=" "),
            make_visit(
                day(99), town="Foz", plate="BUS9", last_itv="01.01.2026 // 00:00:00"
            ),
        ]

    def loan_row(self, loans):
        loan_record = self.pick(loans)
        stopdate = loan_record["stopdate"] + timedelta(days=self.pick([0, 0, 14]))
        return_date = stopdate + timedelta(days=self.pick([0, 9, 9, 9]))
        return {
            "user_id": loan_record["user_id"],
            "passport": self.pick(["ID1", "ID2"]),
            "first_name": self.pick(WORDS),
            "surname1": "Paz",
            "birthdate": self.pick(["1/2/1990", "01/02/1990", "01/01/0001"]),
            "town": loan_record["town"],
            "address": "Here",
            "phone": "600000000",
            "signature": loan_record["signature"],
            "date_time": self.pick(
                [f"{stopdate:%d/%m/%Y}"] * 9 + [_format_unpadded_date(stopdate, "/")]
            )
            + self.pick(["  10:00:00"] * 8 + [" 10:00:00", "  99:99", ""]),
            "returned_at": self.maybe(
                f"{return_date:%d/%m/%Y} {self.pick(RETURN_HOURS)}:00:00", 0.2
            ),
            "post": self.pick([None, " ", "Good."]),
            "post_date": f"{return_date:%d/%m/%Y}  00:00:00",
            "likes": self.pick(["1", "-0", "007", "12345678"]),
            "dislikes": "0",
        }


def _format_unpadded_date(value, separator):
    return separator.join(map(str, (value.day, value.month, value.year)))


def _deduplicate_by_loan_key(records):
    return list(
        {(r["signature"], r["user_id"], r["stopdate"]): r for r in records}.values()
    )
