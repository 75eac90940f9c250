"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict

from cleanmart.sources.inputs import SOURCE_COLUMNS


def parse_csv(content: str) -> list[list[str | None]] | None:
    """Parse CSV text character by character. Return ``None`` if the quoting is malformed."""
    text, position, records = content.removeprefix("\N{BYTE ORDER MARK}"), 0, []

    def at_record_end() -> bool:
        return position == len(text) or text.startswith(("\n", "\r\n"), position)

    while position < len(text):
        if at_record_end():
            position = text.index("\n", position) + 1
            continue
        record = []
        while True:
            value = ""
            if text.startswith('"', position):
                while text.startswith('"', position):
                    closing_quote = text.find('"', position + 1)
                    if closing_quote < 0:
                        return None
                    value, position = (
                        value + text[position:closing_quote],
                        closing_quote + 1,
                    )
                value = value[1:]
            else:
                while not at_record_end() and text[position] != ",":
                    value, position = value + text[position], position + 1
            record.append(value or None)
            if at_record_end():
                break
            if text[position] != ",":
                return None
            position += 1
        records.append(record)
    return records


def validate_upload(source: str, content: str) -> tuple[str, list]:
    """Return an uploaded file's status and, if it is valid, its records including the header."""
    records = parse_csv(content)
    if source not in SOURCE_COLUMNS:
        return "unknown_source", []
    if records == []:
        return "empty", []
    if records is None or any(
        len(record) != len(SOURCE_COLUMNS[source]) for record in records
    ):
        return "malformed", []
    return "ok", records


def components(edges) -> set[frozenset]:
    """Find connected components by merging node sets one edge at a time."""
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping]
        groups.append(frozenset(edge).union(*overlapping))
    return set(groups)


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def pagerank(edges, iterations: int) -> dict:
    """Compute weighted PageRank over undirected edges ``(a, b, weight)`` by power iteration."""
    adjacency = defaultdict(Counter)
    for a, b, weight in edges:
        adjacency[a][b] += float(weight)
        adjacency[b][a] += float(weight)
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[n] * weight / adjacency[n].total()
                for n, weight in adjacency[node].items()
            )
            for node in adjacency
        }
    return scores
