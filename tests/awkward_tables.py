"""Small synthetic test tables with frequent nulls, duplicates, ties and malformed text.

Values have low cardinality so that keys collide and rare combinations occur.
"""

import json
import random

from stayfill.functions.beds import BED_FLAGS
from tests.support import day, flags, inventory_line, moment

RESORT_NAMES = {
    1: "Palm Bay",
    2: "Palm Bay",
    3: "palm bay ",
    -4: ' The "Dunes", <East> & Spa\r\nAnnex \\',
    2**62: "Café 星の宿 🌴 ",
    6: None,
    7: "",
    8: "Ｗide Letters",
}
RESORTS = [1, 1, 1, *RESORT_NAMES, 99]
PRODUCTS = [f"PI|R{number:012d}" for number in range(1, 9)]

CODES = {
    "vendor": {1: "Other", 2: "Club & <Co>"},
    "property_type": {1: "Villa", 2: "N/A", 3: None},
    "room_type": {1: 'King, "Sea"', 2: "", 3: None},
    "status": {34: "Searching", 40: "Confirmed"},
    "source": {1: "Site", 2: None},
}
VENDOR_NUMBERS = ["1.0", " 2 ", "3.7", "40e-1", "+5", "1", "2.0", "1234567890123.0"]
BAD_VENDOR_NUMBERS = [
    None,
    "",
    "pending",
    "-1",
    "1e15",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "١",
    "1\n",
]
BAD_DATES = [
    None,
    "",
    "TBD",
    "2026-02-30",
    "2026-3-12",
    "13/1/2026",
    "2026-03-12 24:00:00",
    "2026-03-12\n",
]
BAD_NUMBERS = [
    "",
    "few",
    "3.0",
    2.5,
    "1,000",
    "9223372036854775808",
    True,
    [1],
    "1\n",
    "٣",
]
BAD_BODIES = [
    None,
    "{}",
    " { } ",
    "[]",
    '{"a":1} and more',
    '{"resorts":[',
    "<html>Busy</html>",
    "null",
    "7",
]

# A resort with fully valid data whose only order can be filled.
_WELL_STOCKED_RESORT = {
    "resorts": [{"resort_id": 50, "resort_name": "Plenty", "vendor_id": 2}],
    "property_mappings": [
        {
            "property_ref": 50,
            "resort_id": 50,
            "property_type_id": 1,
            "room_type_id": 1,
            **flags("bed2"),
        },
        {
            "property_ref": 51,
            "resort_id": 50,
            "property_type_id": 1,
            "room_type_id": 1,
            **flags("bed3"),
        },
        {
            "property_ref": 51,
            "resort_id": 50,
            "property_type_id": 2,
            "room_type_id": 1,
            **flags(),
        },
        {
            "property_ref": 50,
            "resort_id": 51,
            "property_type_id": 1,
            "room_type_id": 1,
            **flags("bed2"),
        },
    ],
    "stay_orders": [
        {
            "order_id": 900,
            "arrival": day(1),
            "departure": day(2),
            "property_ref": 50,
            "source_id": 1,
            "status_id": 34,
        }
    ],
    "inventory": [inventory_line(1, 5, "bed2", resort_id=50)],
}


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases=(None,), odds=0.06):
        return self.choice(edge_cases) if self.random() < odds else default

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 10)

    def flags(self):
        bed_type = self.choice(
            ["studio", "bed1", "bed1", "bed1", "bed2", "bed3", "bed4"]
        )
        return {
            flag: self.mostly(flag == bed_type, [None, True, False], 0.15)
            for flag in BED_FLAGS
        }

    def unit(self):
        return {
            "resort_id": self.mostly(self.choice(RESORTS)),
            "property_type_id": self.mostly(self.choice([1, 1, 1, 2, 3]), [None, 9]),
            "room_type_id": self.mostly(self.randint(1, 3), [None, 9]),
            **self.flags(),
        }

    def time(self, first_day, last_day):
        return moment(
            self.randint(first_day, last_day),
            self.choice([0, 2.5, 12, 12, 24 - 1e-6 / 3600]),
        )

    def order(self, order_id):
        arrival_offset = self.randint(-1, 7)
        num_nights = self.mostly(self.randint(1, 3), [0, -2, 7, 800], 0.1)
        return {
            "order_id": order_id,
            "created_on": self.mostly(
                self.time(-3, 0), [None, self.time(-30, -10)], 0.3
            ),
            "arrival": self.mostly(day(arrival_offset), odds=0.03),
            "departure": self.mostly(day(arrival_offset + num_nights), odds=0.03),
            "property_ref": self.mostly(self.randint(1, 40)),
            "source_id": self.mostly(self.randint(1, 2), [None, 9]),
            "status_id": self.mostly(34, [None, 40, 40, 9], 0.25),
        }

    def inventory_line(self):
        row = {
            **self.unit(),
            "stay_date": self.mostly(day(self.randint(-1, 9)), odds=0.02),
            "available_count": self.mostly(
                self.choice([0, 1, 1, 2]), [None, -3, 10**10]
            ),
            "run_count": self.mostly(self.choice([1, 2, 2, 2])),
            "creation_date": self.mostly(self.time(-3, 1), odds=0.02),
            "is_deleted": self.mostly(False, [None, True]),
        }
        if row["is_deleted"] is not False:
            row["run_count"] = 3
        if row["resort_id"] in (7, 8):
            row["creation_date"] = (
                self.time(-3, -2) if row["resort_id"] == 7 else self.time(1, 1)
            )
        return row

    def written_date(self, offset):
        date = day(offset)
        us_date = f"{date.month}/{date.day}/{date.year}"
        date_strings = [
            f"{date}",
            f" {date} ",
            f"{date} 16:00:00",
            f"{date}T00:00:00",
            us_date,
        ]
        return self.mostly(self.choice(date_strings), BAD_DATES, 0.1)

    def demand(self):
        resort_id = self.choice(RESORTS)
        return {
            "resort_id": self.mostly(resort_id),
            "resort": self.mostly(RESORT_NAMES.get(resort_id)),
            "arrival": self.written_date(self.randint(1, 2)),
            "departure": self.written_date(self.randint(1, 4)),
            "min_units": self.mostly(self.randint(-1, 4)),
        }

    def record(self, **fields):
        """Build a JSON object with some fields randomly omitted or set to null."""
        return {
            name: self.mostly(value, odds=0.02)
            for name, value in fields.items()
            if self.random() > 0.02
        }

    def entries(self, factory, max_count):
        return self.mostly(
            [factory() for _ in range(self.mostly(self.randint(1, max_count), [0]))],
            [{}, "", [3]],
            0.004,
        )

    def number(self, value):
        return self.mostly(
            self.choice([value, f"{value}", f" {value:+d} "]), BAD_NUMBERS, 0.008
        )

    def response(self, product_id):
        def make_offer():
            return self.record(
                consumerType="MEMBER",
                availableCount=self.number(self.choice([-2, 0, 3, 9, 10])),
            )

        def make_calendar_day():
            stay_date = self.mostly(str(day(self.randint(1, 3))), BAD_DATES)
            return self.record(
                date=stay_date, inventoryOfferings=self.entries(make_offer, 2)
            )

        def make_unit():
            return self.record(
                unitType=self.choice(["STU", "1BR", "2BR", "1br", ""]),
                unitName=self.choice(["Classic", ' Équipé, "Deux"\n']),
                totalPointsBeforeDiscount=self.number(
                    self.choice([0, 800, 1600, 2400])
                ),
                totalPointsAfterDiscount=self.number(self.choice([0, -5, 790, 1598])),
                calendarDays=self.entries(make_calendar_day, 3),
            )

        def make_offering():
            return self.record(
                offeringName="Main", accomdationClasses=self.entries(make_unit, 2)
            )

        def make_resort():
            next_product_id = PRODUCTS[(PRODUCTS.index(product_id) + 1) % len(PRODUCTS)]
            return self.record(
                name=self.choice(["Palm Bay", "palm bay "]),
                productId=self.mostly(
                    product_id, [next_product_id, next_product_id, ""], 0.35
                ),
                resortOfferings=self.entries(make_offering, 2),
                notes=self.choice([1.5, True, [[{"deep": None}]]]),
            )

        return self.record(pageInfo={"total": 1}, resorts=self.entries(make_resort, 2))

    def call(self, call_id):
        product_id = self.choice(PRODUCTS[:5])
        return {
            "call_id": call_id,
            "product_id": product_id,
            "check_in": day(self.randint(1, 2)),
            "check_out": day(self.randint(2, 4)),
            "fetch_timestamp": self.time(-3, -2),
            "response_body": self.mostly(
                json.dumps(self.response(product_id), indent=1), BAD_BODIES, 0.5
            ),
        }

    def capture(self, file_index):
        product_id = self.choice(PRODUCTS)
        fetched_at = self.mostly(self.time(-3, -1), [self.time(0, 0)], 0.03)
        request = self.record(
            resort_id=self.mostly(self.choice(RESORTS), [" 7 ", "seven", 1.5]),
            product_id=self.mostly(product_id, [""]),
            check_in=self.mostly(str(day(self.randint(1, 2))), BAD_DATES),
            check_out=self.mostly(str(day(self.randint(2, 3))), BAD_DATES),
            fetch_timestamp=self.mostly(
                fetched_at.isoformat(), ["noon", "2026-03-11T12:00:00Z"]
            ),
        )
        response = self.mostly(
            self.response(product_id), [None, {}, {"pageInfo": None}, [], "down"], 0.12
        )
        text = json.dumps(
            self.record(request_info=request, api_response=response),
            indent=2,
            ensure_ascii=False,
        )
        malformed_texts = [
            "",
            text[: len(text) // 2],
            f"{text}{text}",
            f"[{text}]",
            "null",
            text.replace('"', "'"),
        ]
        prefix = self.choice(["resort", "Zone", "_é +%41", ".a/../b:c", "[x]*"])
        return {
            "file_name": f"{prefix}_{file_index}.json",
            "json_text": self.mostly(text, malformed_texts),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables. Only keys and required columns are guaranteed to be valid."""
    gen = _EdgeCaseGenerator(seed)
    tables = {
        "code_lists": [
            {"list_name": list_name, "code_id": code_id, "code_name": name}
            for list_name, codes in CODES.items()
            for code_id, name in codes.items()
        ],
        "resorts": [
            {
                "resort_id": resort_id,
                "resort_name": name,
                "vendor_id": gen.mostly(2, [None, 1, 9], 0.15 * (resort_id > 1)),
            }
            for resort_id, name in RESORT_NAMES.items()
        ],
        "property_mappings": gen.with_repeats(
            [
                {"property_ref": gen.mostly(gen.randint(1, 40)), **gen.unit()}
                for _ in range(70)
            ]
        ),
        "stay_orders": [
            gen.order(order_id) for order_id in [-(2**63), 2**63 - 1, *range(500)]
        ],
        "order_bookings": gen.with_repeats(
            [
                {
                    "order_id": gen.mostly(gen.randint(0, 550)),
                    "booking_id": gen.mostly(gen.randint(1, 60)),
                }
                for _ in range(300)
            ]
        ),
        "bookings": [{"booking_id": booking_id} for booking_id in range(10, 70)],
        "inventory": gen.with_repeats([gen.inventory_line() for _ in range(4000)]),
        "order_demand": gen.with_repeats([gen.demand() for _ in range(300)]),
        "resort_id_map": [
            {
                "row_no": row_no,
                "resort_id": gen.mostly(gen.choice(RESORTS)),
                "vendor_resort_id": gen.mostly(
                    gen.choice(VENDOR_NUMBERS), BAD_VENDOR_NUMBERS, 0.3
                ),
            }
            for row_no in gen.sample(range(-10, 100), 18)
        ],
        "responses": [gen.call(call_id) for call_id in range(90)],
        "captures": [gen.capture(file_index) for file_index in range(300)],
    }
    return {
        name: rows + _WELL_STOCKED_RESORT.get(name, []) for name, rows in tables.items()
    }
