"""Synthetic raw tables and their expected cleaned output, small enough to check by hand."""

EXAMPLE = {
    "raw_patents": [
        ("100", "utility", "2015-01-06", 'Widget, "smart"'),
        ("0101", "utility", "2016-13-45", " Gear\\"),
        ("D200", "design", "2026-01-06", "Lamp\twith\nshade"),
        ("300", "utility", "2016-05-03", "Valve"),
        ("400", "utility", "2016-06-07", "N/A"),
        ("99", "utility", "2014-12-30", "Lever"),
        ("500", "utility", None, "Spring"),
    ],
    "raw_abstracts": [("100", "A\r\nB"), ("100", "A\r\nB"), ("99", "C")],
    "raw_inventors": [
        ("100", "0", "i1", "Ana", "Ruiz", "L1"),
        ("100", "1", "i1", "Ana", "Ruiz", "L1"),
        ("100", "2", "i2", "Bo", None, "L2"),
        ("0101", "0", "i1", "Ana", "Ruiz", "L1"),
        ("D200", "0", "i1", "Anna", "Ruiz", "L2"),
        ("D200", "1", "i3", "Ana", "Ruiz", "L3"),
        ("0101", "1", "i4", None, None, None),
        ("99", "0", "i5", "Cy", "Lund", "L1"),
    ],
    "raw_locations": [
        ("L1", None, "US"),
        ("L1", None, "US"),
        ("L2", None, "JP"),
        ("L3", None, None),
        ("L4", None, "NA"),
    ],
    "raw_assignees": [
        ("100", "0", "c1", None, "Acme, Inc.", "2"),
        ("100", "1", "c2", None, "Beta KK", "3"),
        ("300", "0", "c1", None, "Acme, Inc.", "2"),
        ("300", "0", "c1", None, "Acme, Inc.", "2"),
        ("0101", "0", "c3", "Di Moss", None, "4"),
        ("99", "0", "c2", None, "Beta KK", "3"),
    ],
    "raw_applications": [
        (3, None, "100", "2012-01-01"),
        (1, None, "100", "1074-01-01"),
        (2, None, "100", "2013-05-05"),
        (4, None, "0101", "1900-01-01"),
        (5, None, "D200", "1899-12-31"),
        (6, None, "300", "9999-01-01"),
        (7, None, "99", "2010-01-01"),
    ],
}

CLEAN_EXAMPLE = {
    "patents": [
        ("100", "utility", "2015-01-06", 'Widget, "smart"', 2015),
        ("0101", "utility", "2016-13-45", " Gear\\", 2016),
        ("D200", "design", "2026-01-06", "Lamp\twith\nshade", 2026),
        ("300", "utility", "2016-05-03", "Valve", 2016),
        ("400", "utility", "2016-06-07", None, 2016),
    ],
    "abstracts": [("100", "A\r\nB"), ("100", "A\r\nB")],
    "inventors": [
        ("100", "i1", "Ana Ruiz", "L1"),
        ("100", "i2", "Bo", "L2"),
        ("0101", "i1", "Ana Ruiz", "L1"),
        ("D200", "i1", "Anna Ruiz", "L2"),
        ("D200", "i3", "Ana Ruiz", "L3"),
        ("0101", "i4", None, None),
    ],
    "locations": [("L1", "US"), ("L2", "JP")],
    "companies": [
        ("100", "c1", "Acme, Inc.", "2"),
        ("100", "c2", "Beta KK", "3"),
        ("300", "c1", "Acme, Inc.", "2"),
    ],
    "applications": [
        ("100", "2013-05-05"),
        ("0101", "1900-01-01"),
        ("300", "9999-01-01"),
    ],
    "relationships": [
        ("100", "i1", "c1"),
        ("100", "i1", "c2"),
        ("100", "i2", "c1"),
        ("100", "i2", "c2"),
        ("0101", "i1", None),
        ("0101", "i4", None),
        ("D200", "i1", None),
        ("D200", "i3", None),
        ("300", None, "c1"),
    ],
}
