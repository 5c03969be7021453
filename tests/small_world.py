"""A small test dataset whose expected reports can be computed by hand.

All locations, pages and responses are synthetic, and several are intentionally malformed.
"""

import json

from tests.plane import box, parse_wkt, spell
from tests.support import at


def cell_id(number: int) -> str:
    digits = sum(
        number // 7**position % 7 << 21 + 3 * position for position in range(8)
    )
    return f"{0x8828000001FFFFF + digits:x}"


def child_id(cell: str, digit: int) -> str:
    return f"{int(cell, 16) + (1 << 52) - (7 - digit << 18):x}"


def hexagon_wkt(x: float, y: float) -> str:
    vertex_offsets = [(-2, 0), (-1, -2), (1, -2), (2, 0), (1, 2), (-1, 2), (-2, 0)]
    return (
        "POLYGON (("
        + ", ".join(f"{x + dx / 16} {y + dy / 16}" for dx, dy in vertex_offsets)
        + "))"
    )


def rectangle_wkt(*bounds: float) -> str:
    return spell([[box(*bounds)]])


def make_page_body(hotspots: list, cursor: str | None = None) -> str:
    return json.dumps(
        {"data": hotspots} | ({} if cursor is None else {"cursor": cursor})
    )


def make_hotspot(
    address: str | None, cell: str | None, lng=None, lat=None, status: str = "online"
) -> dict:
    return {
        "address": address,
        "lng": lng,
        "lat": lat,
        "location_hex": cell,
        "status": {"online": status},
    }


def uplinks(*rssi_values: int | None, heard: str = "2024-02-20T00:00:00Z") -> str:
    return json.dumps(
        {
            "uplinks": [
                {"rssi": rssi, "snr": 1.5, "timestamp": heard} for rssi in rssi_values
            ]
        }
    )


(
    HOTSPOT_ONLY,
    LOST_BOTH,
    IN_LAKE,
    GAINED,
    ON_BORDER,
    NEVER_PROBED,
    MAINLAND,
    ISLAND,
    AT_SEA,
    SILENT,
    TWO_AREAS,
    TWO_REGIONS,
    ORPHAN,
    UNCOUNTED,
    OFF_GRID,
) = map(cell_id, range(7, 7 * 16, 7))
# The cells above are centre children of different parents, so this cell forms the only adjacent pair.
NEIGHBOUR_CELL = cell_id(8)
PENTAGON = "8808000001fffff"

# Boundary vertices of cell 8842f6c401fffff.
HEXAGON = parse_wkt(
    "POLYGON ((65.9464081 21.7556922, 65.9474779 21.7514071, 65.9523624 21.7499367, 65.9561776 21.7527513,"
    " 65.9551083 21.7570366, 65.9502233 21.7585072, 65.9464081 21.7556922))"
)

GRID = [
    (HOTSPOT_ONLY, 100, hexagon_wkt(3, 3)),
    (LOST_BOTH, 200, hexagon_wkt(0.5, 3)),
    (IN_LAKE, 50, hexagon_wkt(1.5, 1.5)),
    (GAINED, 300, hexagon_wkt(6, 1).replace(" ", "\t")),
    (ON_BORDER, 70, hexagon_wkt(4, 2)),
    (NEVER_PROBED, 400, hexagon_wkt(7, 3)),
    (MAINLAND, 1, hexagon_wkt(11, 1)),
    (ISLAND, 15, hexagon_wkt(15, 1)),
    (AT_SEA, 80, hexagon_wkt(13, 1)),
    (SILENT, 500, hexagon_wkt(4, -6)),
    (TWO_AREAS, 10, hexagon_wkt(23, 1)),
    (TWO_REGIONS, 20, hexagon_wkt(25.5, 1)),
    (ORPHAN, 7, hexagon_wkt(31, 1)),
    (UNCOUNTED, None, hexagon_wkt(41, 1)),
    (NEIGHBOUR_CELL, 0, hexagon_wkt(3, 3.25)),
    (PENTAGON, 5, "POLYGON ((50 0, 52 0, 52 2, 51 3, 50 2, 50 0))"),
]

ADMIN_AREAS = [
    (1, "usa", "div1", "01", None, "AL", "Alder", rectangle_wkt(0, 0, 8, 4)),
    (2, "usa", "div1", "02", None, "AK", "Aspen", None),
    (
        3,
        "usa",
        "div2",
        "01001",
        "01",
        None,
        "Lakeside",
        spell([[box(0, 0, 4, 4), box(1, 1, 2, 2)]]),
    ),
    (4, "usa", "div2", "01002", "01", None, "Eastfield", rectangle_wkt(4, 0, 8, 4)),
    (
        5,
        "usa",
        "div2",
        "02001",
        "02",
        None,
        "Two Isles",
        spell([[box(10, 0, 12, 2)], [box(14, 0, 16, 2)]]),
    ),
    (6, "usa", "div2", "99001", "99", None, "Orphan", rectangle_wkt(30, 0, 32, 2)),
    (7, "canada", "div1", "10", None, "B.", "Birch", None),
    (
        8,
        "canada",
        "div2",
        "1001",
        "10",
        None,
        "Peak",
        "POLYGON ((0 -8, 8 -8, 4 -2, 0 -8))",
    ),
    (9, "canada", "div2", "1002", "10", None, "No land", None),
    (10, "canada", "div2", "1003", None, None, "Claim", rectangle_wkt(25, 0, 27, 2)),
    (11, "europe", "div1", "UK", None, None, "Own name", None),
    (12, "europe", "div1", "XX", None, None, "Unlisted", None),
    (13, "europe", "div2", "UKA1", "UK", None, "West", rectangle_wkt(20, 0, 24, 2)),
    (14, "europe", "div2", "UKA2", "UK", None, "East", rectangle_wkt(22, 0, 26, 2)),
    (
        15,
        "europe",
        "div2",
        "XXA1",
        "XX",
        None,
        "Empty quarter",
        rectangle_wkt(40, 0, 42, 2),
    ),
    (
        16,
        "europe",
        "nuts3",
        "UKA11",
        "UK",
        None,
        "Far west",
        rectangle_wkt(20, 0, 24, 2),
    ),
]

EXPLORER_LOG = [
    *((cell, True, at("01-31 10:15")) for cell in (HOTSPOT_ONLY, LOST_BOTH)),
    (SILENT, False, at("02-05 08:00")),
    (ISLAND, True, at("02-27 08:59:59.999999")),
    *(
        (cell, True, at("02-27 09:00"))
        for cell in (HOTSPOT_ONLY, IN_LAKE, OFF_GRID, GAINED.upper())
    ),
    *(
        (cell, True, at("02-27 09:30"))
        for cell in (HOTSPOT_ONLY, NEVER_PROBED, NEVER_PROBED)
    ),
]

MAPPERS_LOG = [
    (HOTSPOT_ONLY, False, at("02-28")),
    (LOST_BOTH, True, at("01-30")),
    (LOST_BOTH, False, at("02-26")),
    (GAINED, False, at("01-31 23:59:59.999999")),
    (GAINED, True, at("02-25")),
    (GAINED, False, at("02-25")),
    (MAINLAND, True, at("02-22")),
    (MAINLAND, True, at("02-22")),
    (ISLAND, False, at("02-23")),
    (SILENT, False, at("02-01")),
    (TWO_AREAS, True, at("02-23 00:14:59")),
    (TWO_REGIONS, True, at("02-10")),
    (TWO_REGIONS, None, at("02-23 00:29:59")),
    (ORPHAN, True, at("02-24")),
    (UNCOUNTED, True, at("02-24")),
    (NEIGHBOUR_CELL, False, at("02-24")),
    (OFF_GRID, True, at("02-24")),
    ("8808000003fffff", True, at("02-24")),
    ("", True, at("02-24")),
    (None, True, at("02-29")),
]

FIRST_CRAWL = at("03-01 06:00")
BROKEN_CRAWL = at("03-02 06:00")
LAST_CRAWL = at("03-03 06:00")
HOTSPOT_PAGES = [
    (
        1,
        FIRST_CRAWL,
        None,
        make_page_body(
            [
                make_hotspot("a", SILENT, 4, -6),
                make_hotspot("b", ""),
                make_hotspot("c", None),
            ],
            "x",
        ),
    ),
    (
        1,
        FIRST_CRAWL,
        None,
        make_page_body(
            [
                make_hotspot("a", SILENT, 4, -6),
                make_hotspot("b", ""),
                make_hotspot("c", None),
            ],
            "x",
        ),
    ),
    (2, FIRST_CRAWL, "x", make_page_body([make_hotspot("lost", ISLAND)], "y")[:-4]),
    (
        3,
        FIRST_CRAWL,
        "x",
        make_page_body(
            [None, 5, make_hotspot(None, AT_SEA), {"address": "d", "status": "up"}], ""
        ),
    ),
    (4, BROKEN_CRAWL, None, make_page_body([make_hotspot("a", SILENT)]) + " and more"),
    (5, BROKEN_CRAWL, None, '{"data": null}'),
    (6, BROKEN_CRAWL, None, f"[{make_page_body([])}]"),
    (
        7,
        LAST_CRAWL,
        None,
        make_page_body(
            [
                make_hotspot("a", GAINED, 6, 1, "offline"),
                make_hotspot("e", GAINED, 4, 2, "offline"),
            ],
            "p",
        ),
    ),
    (
        8,
        LAST_CRAWL,
        "q",
        make_page_body(
            [make_hotspot("a", SILENT, 4, -6), make_hotspot("f", TWO_AREAS, 23, 1)], "r"
        ),
    ),
    (
        9,
        LAST_CRAWL,
        "r",
        make_page_body(
            [{"address": "g", "timestamp_added": "2024-01-02T03:04:05"}], "s"
        ),
    ),
    (
        10,
        LAST_CRAWL,
        "r",
        make_page_body(
            [{"address": "h", "timestamp_added": "2024-01-02T03:04:05.5+02:00"}], "s"
        ),
    ),
    (
        11,
        LAST_CRAWL,
        "s",
        make_page_body([{"address": "i", "timestamp_added": "soon"}]),
    ),
    (12, LAST_CRAWL, "loop", make_page_body([], "back")),
    (13, LAST_CRAWL, "back", make_page_body([], "loop")),
    (14, LAST_CRAWL, "back", make_page_body([])),
]

PROBE_RESPONSES = [
    (child_id(NEVER_PROBED, 0), 429, "slow down", at("03-01 00:10")),
    (child_id(NEVER_PROBED, 2), 200, uplinks(-120, None, -115), at("03-01 00:20")),
    (child_id(NEVER_PROBED, 2), 200, uplinks(-120, None, -115), at("03-01 00:20")),
    *(
        (child_id(MAINLAND, digit), 200, uplinks(), at(f"03-01 01:0{digit}"))
        for digit in range(6)
    ),
    (child_id(MAINLAND, 6), 500, None, at("03-02 01:00")),
    *(
        (child_id(ISLAND, digit), 200, '{"uplinks":[]}', at("03-01 02:00"))
        for digit in (0, 0, 1, 2, 3, 4, 5)
    ),
    (child_id(ISLAND, 6), 200, uplinks(-90)[:-1], at("03-01 02:00")),
    (child_id(ISLAND, 6), 200, "{'uplinks': []}", at("03-01 02:00")),
    (child_id(ISLAND, 6), None, uplinks(-90), at("03-01 02:00")),
    (
        child_id(GAINED, 1),
        200,
        uplinks(-110, heard="2024-01-31T03:00:00Z"),
        at("03-01 03:00"),
    ),
    (
        child_id(SILENT, 1),
        200,
        uplinks(-80, heard="2023-01-01T00:00:00Z"),
        at("03-01 03:00"),
    ),
    (child_id(SILENT, 1), 200, uplinks(), at("03-01 04:00")),
    *(
        (child_id(PENTAGON, digit), 500, "", at("03-01 05:00"))
        for digit in (0, 2, 3, 4, 5, 6)
    ),
    (child_id(PENTAGON, 1), 200, uplinks(-70), at("03-01 05:00")),
    (child_id(ORPHAN, 0).upper(), 200, uplinks(-70), at("03-01 05:00")),
    ("f" * 40, 200, '{"uplinks": [1]}', at("03-01 05:00")),
]

COUNTY_TABLE = "\r\n".join(
    [
        "",
        "County       HASC     FIPS  2010 pop. Area-mi Area-km Seat",
        "------------ -------- ----- --------- ------- ------- ----",
        "Lake, Sid&eacute;   US.AL.LS 01001     1,234     n/a         A&amp;B"
        + "x" * 120,
        "   ",
        "County       HASC     FIPS  2010 pop. Area-mi Area-km Seat",
        "Eastfield    US.AL.EF 01002        -5      10      26",
        "Eastfield    US.AL.EG 01002        12      10      26 Pe&#241;a",
    ]
)

TABLES = {
    "population_grid": GRID,
    "admin_areas": ADMIN_AREAS,
    "world_areas": [
        (1, "AAA", "Westland", "A.1", "One", None, None, rectangle_wkt(0, -10, 12, 10)),
        (
            2,
            "AAA",
            "West Land",
            "A.2",
            "Two",
            "A.2.1",
            "Part",
            rectangle_wkt(5, -10, 24, 10),
        ),
        (3, "BBB", "Eastland", None, None, None, None, rectangle_wkt(40, -10, 45, 10)),
    ],
    "countries": [
        ("GB", "gb", None, None, "Great Isle"),
        ("FR", "fr", None, None, "Mainland"),
    ],
    "explorer_updates": EXPLORER_LOG,
    "mappers_updates": MAPPERS_LOG,
    "hotspot_pages": HOTSPOT_PAGES,
    "probe_responses": PROBE_RESPONSES,
    "county_pages": [
        (
            1,
            at("02-01"),
            f'<p>List</p><PRE class="list">{COUNTY_TABLE}</PRE><pre>other</pre>',
        ),
        (2, at("02-02"), "<preface>moved</preface>"),
    ],
    "population_features": [
        (1, 2.5, None),
        (2, None, "POLYGON ((0 0, 1"),
        (3, 1.0, "POLYGON ((0 0, 1 0, 0 1, 0 0))"),
    ],
    "boundary_features": [
        (feature_id, "made_up", crs, "007", None, None, None, wkt)
        for feature_id, (crs, wkt) in enumerate(
            [
                ("EPSG:4326", None),
                ("EPSG:4326", " multipolygon  Empty "),
                ("EPSG:4326", "POLYGON ((0 0, 1 0, 1"),
                ("EPSG:4326", "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))"),
                ("EPSG:4326", "POLYGON ((0 0, 1 0, 1 1, 0 0)) and more"),
                ("EPSG:4326", "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))"),
                (
                    "EPSG:4326",
                    "polygon(\n( -0.0000004\t0.0000005 ,.05 -1E-2,+0.05  0.0500005 ) )",
                ),
                (
                    "EPSG:3857",
                    "MultiPolygon ( ( (12000000 0, 12003000 0, 12000000 3e3) , (1 1) ) ,((5. 5, 6 6)) )",
                ),
                ("EPSG:9999", "MULTIPOLYGON (((0 0, 2 2, 2 0, 0 2, 0 0)))"),
            ]
        )
    ],
}
