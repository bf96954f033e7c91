"""Small random edge-case tables with ties, nulls and extreme values, skewed toward one feed, game and player.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random

from plyflow import schemas
from tests.support import timestamp_at, side

NAMES = [
    "ana",
    "Ana",
    "bo",
    "NA",
    "null",
    "",
    "é",
    "ｚ",
    "\U0001d50e",
    'q"\\\t',
    *(f"p{i}" for i in range(14)),
]
GAMES = [
    "ab02",
    "AB02",
    "ab02x",
    "Gm01",
    " g",
    "%",
    ".*",
    "é1",
    "",
    *(f"g{i:02d}" for i in range(24)),
]
FEEDS = ["a", "B", "ｚ", "\U0001d50e", ""]
MOVES = ["e2e4", "e7e5", "g1f3"]
STATUSES = [
    "started",
    "started",
    "mate",
    "resign",
    "outoftime",
    "draw",
    "stalemate",
    "Draw",
    "mât",
    "",
    None,
]
WINNERS = [
    "white",
    "white",
    "black",
    "black",
    " Blanc ",
    "NOIR",
    "remise",
    "null",
    "",
    None,
    None,
]
NUMBERS = [
    0.0,
    2.5,
    3.5,
    5.0,
    14.0,
    59.5,
    60.0,
    180.0,
    6005.0,
    -1.0,
    None,
    float("nan"),
    float("inf"),
]
CLOCK_TEXTS = [
    "13",
    " 13\t",
    "+13",
    "1.3e+01",
    "59.5",
    ".5",
    "7.",
    "600",
    "12d",
    "NaN",
    "1:05",
    "1e999",
    "٣",
    "",
    None,
]
RATINGS = [1500, 1500, 1500, 1501, 1899, -1, 2**31 - 1, -(2**31), None]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"id":"g01"}]',
    '"id"',
    '{"id":"g01"',
    '{"id":"g01"} x',
    '{"id":"g01"}]',
]


class _TableGenerator(random.Random):
    def hot(self, hot_key, other_keys):
        return hot_key if self.random() < 0.4 else self.choice(other_keys)

    def game(self):
        return self.hot("hot", [*GAMES, None])

    def name(self):
        return self.hot("hub", [*NAMES, None])

    def feed(self):
        return self.hot("main", FEEDS)

    def moment(self, steps=150):
        return timestamp_at(
            900 * self.randrange(-steps, steps) + self.choice([0, 0, 0, 0.000001, 61.5])
        )

    def some(self, **fields):
        return {key: value for key, value in fields.items() if self.random() < 0.85}

    def clock(self):
        return self.choice([180, 59.5, 3, 600, "13", "12d", "NaN", "", None, True, [1]])

    def payload(self):
        kind_selector = self.random()
        if kind_selector < 0.06:
            return self.choice(MALFORMED_PAYLOADS)
        if kind_selector < 0.1:
            return json.dumps(
                self.choice(
                    [
                        {},
                        {"fen": "8/8 w"},
                        {"d": {"id": "g01"}},
                        {"ID": "x", "game_id": "g02"},
                    ]
                )
            )
        message = self.some(wc=self.clock(), bc=self.clock())
        if self.random() < 0.25:
            message["game_id"] = self.choice([self.game(), 7])
        if kind_selector < 0.3:
            players = {
                color: self.choice(
                    [
                        *[side(self.name(), self.choice(RATINGS))] * 6,
                        side(5, "1"),
                        side("bo", 1.5),
                        "x",
                    ]
                )
                for color in ("white", "black")
            }
            status = self.choice(
                [
                    *[{"id": 1, "name": self.choice(STATUSES)}] * 6,
                    "mate",
                    {"name": 3},
                    None,
                ]
            )
            message |= self.some(
                status=status,
                winner=self.choice(WINNERS),
                players=players,
                lm="h2h4",
                fen="x w",
            )
            message["id"] = self.choice([*[self.game()] * 9, 12])
        else:
            fen = self.choice(
                ["8/8 w", "8/8 b", "8/k b KQ", "K/8 w", "K/8", "8/8  b", " w", None, 4]
            )
            message |= {
                "fen": fen,
                "lm": self.choice([*MOVES, *MOVES, None, ""]),
                **self.some(winner="white"),
            }
        return json.dumps(message, ensure_ascii=self.random() < 0.5)

    def positions(self, count, initial_seq):
        next_seq = {}
        for _ in range(count):
            feed_id = self.feed()
            next_seq[feed_id] = next_seq.get(feed_id, initial_seq) + self.choice(
                [*[1] * 30, 3, 2**33]
            )
            yield feed_id, next_seq[feed_id]

    def sticky(self, factory, repeat_probability):
        """Return a function that reuses a key's last value with the given probability, or else calls ``factory``."""
        last_values = {}

        def next_value(key):
            if key not in last_values or self.random() > repeat_probability:
                last_values[key] = factory()
            return last_values[key]

        return next_value

    def feed_messages(self):
        next_payload = self.sticky(self.payload, 0.1)
        return [
            (feed_id, seq, self.moment(), next_payload(feed_id))
            for feed_id, seq in self.positions(900, -5)
        ]

    def move_history(self):
        next_game = self.sticky(self.game, 0.85)
        next_move = self.sticky(
            lambda: (self.choice([*MOVES, "", None]), *self.choices(NUMBERS, k=2)), 0.2
        )
        rows = []
        for feed_id, seq in self.positions(900, -20):
            last_move, wc, bc = next_move(feed_id)
            if self.random() < 0.12:
                fields = (
                    None,
                    None,
                    None,
                    None,
                    wc,
                    bc,
                    self.choice(STATUSES),
                    self.choice(WINNERS),
                )
            else:
                color = self.choice([*["white", "black"] * 6, "White"])
                fields = (
                    self.name(),
                    self.choice(RATINGS),
                    last_move,
                    color,
                    wc,
                    bc,
                    None,
                    None,
                )
            rows.append((feed_id, seq, self.moment(), next_game(feed_id), *fields))
        return rows

    def topic_records(self):
        keys = [b"main", b"main", "é".encode(), b"", b"\xff", None]
        rows = []
        for offset in range(120):
            value = self.choice(
                [*[(self.payload() or "").encode()] * 4, b"\xc3", b"\xed\xa0\x80", None]
            )
            rows.append(
                (self.randrange(3), offset, self.moment(), self.choice(keys), value)
            )
        return rows + rows[10:30] + [rows[0]] * 70

    def listing(self):
        if self.random() < 0.1:
            return self.choice([*MALFORMED_PAYLOADS, "{}", "<html></html>"])
        channels = self.sample(
            ["top", "blitz", "Blitz", "a.b", "", "é", "ü"], self.randrange(1, 5)
        )
        invalid_entries = [
            {},
            {"gameId": 5},
            {"gameid": "g01"},
            {"user": {"gameId": "g01"}},
            '{"gameId":"g01"}',
            None,
        ]
        return json.dumps(
            {
                name: self.choice([*[{"gameId": self.game()}] * 14, *invalid_entries])
                for name in channels
            }
        )

    def channel_snapshots(self):
        next_listing = self.sticky(self.listing, 0.4)
        feeds = [self.feed() for _ in range(300)]
        return [
            (i, feed_id, timestamp_at(900 * (i // 3 - 50)), next_listing(feed_id))
            for i, feed_id in enumerate(feeds)
        ]

    def body(self):
        lines = [
            self.choice([*[self.payload() or ""] * 5, " \t"])
            for _ in range(self.randrange(12))
        ]
        return self.choice(
            [
                *[
                    self.choice(["\n", "\r\n"]).join(lines)
                    + self.choice(["", "\n", "\r"])
                ]
                * 9,
                None,
            ]
        )

    def game_captures(self):
        return [
            (i, self.game() or "hot", self.moment(30), self.body()) for i in range(90)
        ]

    def sheet_rows(self):
        colors = ["white", "black", "W", " black", "blanc", "noir", "?", "", None]
        return [
            (
                3 * i,
                None,
                self.game(),
                self.name(),
                1500,
                self.choice([*MOVES, None]),
                self.choice(colors),
            )
            + (
                *self.choices(CLOCK_TEXTS, k=2),
                self.choice(STATUSES),
                self.choice(WINNERS),
            )
            for i in range(330)
        ]

    def sheet_results(self):
        games = [self.choice([*GAMES, "unknown", "hot", None]) for _ in range(40)]
        rows = [
            (
                game,
                self.choice([3, 4, 5, None]),
                self.choice(STATUSES),
                self.choice(WINNERS),
            )
            for game in games
        ]
        return rows + [("hot", 1, "mate", "white")] * 25

    def search_terms(self):
        terms = [*GAMES, "AB", "g", "G0", " GM01 ", "  ", "zz", "ab02xy", None]
        return [(i, timestamp_at(i), self.hot("HO", terms)) for i in range(150)]

    def moves(self):
        text = self.choice([" ", " ", " \t", "\n"]).join(
            self.choices(MOVES, [8, 2, 1], k=self.randrange(13))
        )
        return self.choice([*[text] * 6, f" {text} ", "e2e4 e7e5", None])

    def record_line(self):
        def make_record():
            status = self.choice(
                [
                    *STATUSES,
                    {"name": "mate", "id": 3},
                    {"id": 3, "name": "mate"},
                    3,
                    [1, "é"],
                    True,
                ]
            )
            extra = self.choice(
                [
                    {},
                    {"a": {"b": {"c": [{"d": 1}]}}, "a.b": {}},
                    {"a": None, "A": 1.5, "": {"": 1}},
                ]
            )
            return (
                self.some(
                    id=self.game(),
                    status=status,
                    moves=self.choice([*[self.moves()] * 5, 4, ["e4"]]),
                )
                | extra
            )

        content = self.choice(
            [
                *[make_record()] * 6,
                [make_record(), make_record()],
                [make_record(), None],
                [[]],
            ]
        )
        return self.choice(
            [*[json.dumps(content)] * 7, self.choice(MALFORMED_PAYLOADS) or ""]
        )

    def record_lines(self):
        return [(2 * i, self.record_line()) for i in range(150)]

    def game_records(self):
        rows = []
        for record_id in range(500):
            start = self.moment(900)
            end = self.choice(
                [
                    *[
                        start
                        + (
                            timestamp_at(self.choice([0, 60.5, 900, 1800, 7200, -5]))
                            - timestamp_at(0)
                        )
                    ]
                    * 12,
                    None,
                ]
            )
            players = {
                color: side(self.name(), self.choice(RATINGS))
                for color in ("white", "black")
            }
            rows.append(
                (
                    record_id,
                    self.choice([self.game(), f"r{record_id}", f"r{record_id}"]),
                    self.choice([*[start] * 20, None]),
                    end,
                    self.choice(["blitz", "blitz", "bullet", None]),
                    self.choice(
                        [
                            {"initial": 180, "increment": 0},
                            {"initial": 60, "increment": None},
                            None,
                        ]
                    ),
                    self.choice([*[players] * 20, None]),
                    self.choice(STATUSES),
                    self.choice(WINNERS),
                    self.moves(),
                )
            )
        return rows + rows[:40]


def generate_tables(seed: int) -> dict[str, list]:
    """Generate rows for every standard table, in random order."""
    generator = _TableGenerator(seed)
    tables = {name: getattr(generator, name)() for name in schemas.TABLES}
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
