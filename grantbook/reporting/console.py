"""Plain-text formatting of the summary document for terminal output."""

from __future__ import annotations

from collections.abc import Mapping

_TOTALS = {
    "total_patents": "Patents",
    "total_inventors": "Inventors",
    "total_companies": "Companies",
}
_TOP_LISTS = {
    "top_inventors": ("Leading inventors", "name"),
    "top_companies": ("Leading companies", "name"),
    "top_countries": ("Leading countries", "country"),
}
_BAR_WIDTH = 24


def format_summary(document: Mapping) -> str:
    """Format the totals and the three top-N lists, with a bar for each count."""
    lines = [f"{title:<10}{document[field]:>15,}" for field, title in _TOTALS.items()]
    for field, (title, label_key) in _TOP_LISTS.items():
        lines += ["", title]
        for item in document[field]:
            bar = "#" * max(
                1, _BAR_WIDTH * item["patents"] // document[field][0]["patents"]
            )
            name = item[label_key] or "(no name)"
            lines.append(
                f"{item['rank']:>3} {item['patents']:>13,} {bar:<{_BAR_WIDTH}} {name}"
            )
    return "\n".join(lines)
