"""Generate a small archive of edge-case rows. All data, including malformed text, is synthetic.

The data is skewed: one category, host, room and file each account for about a third of their table.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from roompulse import schemas
from tests.builders import arrow_table, at, make_friend

CATEGORIES = ["", " ", "042", "42", "a/b", "Game", "game ", "100%", 'q"=:']
CATEGORIES += ["音乐", "长" * 300, "😀", "￮"]
NAMES = [
    "",
    "ann",
    "Ann",
    "ann ",
    "7",
    "é",
    "é",
    "😀",
    "￮",
    *(f"host{i}" for i in range(12)),
]
HEATS = [-70_000, -1, 0, 0, 1, 5, 5, 65_535, 65_536, 131_072, 2**31, 3 * 10**12]
ROOMS = [-(2**31), -5, -1, 0, *range(2, 40), 2**31 - 1]
INVALID_LINES = [
    "",
    " \t",
    "null",
    "7",
    "[]",
    '{"cate":"x","hot":1',
    '{"cate":"x","hot":1} x',
    "{}",
]
SCHEMAS = {
    "heat_lines": schemas.HEAT_LINES,
    "heat_history": schemas.HEAT_HISTORY,
    "room_docs": schemas.ROOM_DOCS,
    "room_recrawls": schemas.ROOM_RECRAWLS,
}


class _RandomDataGenerator(random.Random):
    def skewed(self, hot_value: object, other_values: list) -> object:
        draw = self.random()
        return (
            None
            if draw < 0.06
            else hot_value if draw < 0.4 else self.choice(other_values)
        )

    def heat(self) -> int:
        return self.choice(HEATS) if self.random() < 0.4 else self.randrange(1, 400)

    def entry(self) -> dict | None:
        rid = self.skewed(1, [*ROOMS, 77, 78])
        name = self.skewed("star", NAMES)
        return (
            make_friend(rid, name, self.skewed(True, [False]))
            if self.random() > 0.04
            else None
        )

    def friends(self) -> list | None:
        size = self.choice([None, 0, 1, 2, 3, 6, 7, 8, 25])
        return None if size is None else [self.entry() for _ in range(size)]


def _make_heat_lines(dice: _RandomDataGenerator) -> list[tuple]:
    def make_line() -> str:
        if dice.random() < 0.08:
            return dice.choice(INVALID_LINES)
        heat = dice.heat()
        hot = dice.choice(
            [heat] * 8 + [f"{heat:,}", heat + 0.75, "", "1.2万", None, True]
        )
        fields = {
            "cate": dice.skewed("game", [*CATEGORIES, 42]),
            "hot": hot,
            "badge": {"hot": 9},
        }
        fields["name"] = dice.skewed("star", [*NAMES, 7])
        return json.dumps(fields, ensure_ascii=dice.random() < 0.5)

    midnight = 22 * 60
    minutes = [0, 0.5, 1, 2.99, 3, 4, 5, 9]
    minutes += [midnight + offset for offset in (-4, -3, -2, -1, -0.5, 0, 1, 2)]
    files = [(minute, [make_line() for _ in range(45)]) for minute in minutes]
    files += [
        (2, [make_line() for _ in range(350)]),
        (7, INVALID_LINES),
        (24 * 60, files[0][1]),
    ]
    files += [(5.5, files[0][1][::-1]), (0, files[0][1]), (6, files[3][1])]
    return [
        (file_id, line_no * (3 if file_id % 4 == 0 else 1), at(minute), content)
        for file_id, (minute, lines) in enumerate(files, 1)
        for line_no, content in enumerate(lines, 1)
    ]


def _make_heat_history(dice: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for _ in range(1500):
        slot_minute = dice.choice([-2, -1, 1]) * 24 * 60 + dice.randrange(-15, 15) * 10
        slot_minute = dice.choice([slot_minute, dice.randrange(-15, 15) * 10])
        crawl_minute = slot_minute + dice.choice([0, 0, 0, 0.01, 9.99])
        arrived_at = at(slot_minute + dice.choice([10, 10, 10, 40, 40.01, 3000]))
        hot = dice.heat() if dice.random() > 0.05 else None
        cate = dice.skewed("game", CATEGORIES)
        name = dice.skewed("star", NAMES)
        values = (cate, name, hot, dice.skewed(1, ROOMS))
        rows.append(
            (*values, at(crawl_minute) if dice.random() > 0.03 else None, arrived_at)
        )
    return rows + rows[:60] + [(*row[:-1], at(5000)) for row in rows[30:130]]


def _make_room_docs(dice: _RandomDataGenerator) -> list[tuple]:
    docs = [(dice.skewed(1, ROOMS), dice.friends()) for _ in range(90)]
    shared_friends = [make_friend(rid) for rid in range(2, 10)]
    docs += [
        (50, shared_friends),
        (51, shared_friends[::-1]),
        (52, shared_friends + shared_friends),
        (53, shared_friends[:5]),
        (54, shared_friends[2:]),
    ]
    return [
        (3 * i, rid, dice.skewed("star", NAMES), friends)
        for i, (rid, friends) in enumerate(docs)
    ]


def _make_room_recrawls(dice: _RandomDataGenerator) -> list[tuple]:
    rows = [
        (
            fetch_id,
            dice.skewed(1, [*ROOMS, 77, 90]),
            dice.skewed("star", NAMES),
            dice.friends(),
            dice.choice([None, False, False, True]),
            at(dice.randrange(4)),
            at(dice.randrange(100)),
        )
        for fetch_id in range(60)
    ]
    return rows + rows[:9]


def write_archive(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write an archive in which every table missing from `tables` is empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    builders = (
        _make_heat_lines,
        _make_heat_history,
        _make_room_docs,
        _make_room_recrawls,
    )
    return {name: build(rng) for name, build in zip(SCHEMAS, builders)}
