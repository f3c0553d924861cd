"""Brute-force reference implementations in plain Python that share no code with the library."""

import regex

NO_BREAK_SPACES = "\xa0\u2007\u202f"


def normalize(text):
    allowed_chars = regex.findall(r"[\p{L}\p{Nd}\p{White_Space}]", text)
    return "".join(
        character for character in allowed_chars if ord(character) <= 0xFFFF
    ).lower()


def tokenize(text):
    tokens = regex.split(rf"(?![{NO_BREAK_SPACES}])\p{{White_Space}}", normalize(text))
    return [
        token.strip(NO_BREAK_SPACES) for token in tokens if token.strip(NO_BREAK_SPACES)
    ]


def common_length(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def edits(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_subsequence(candidate, text):
    remaining = iter(text)
    return all(character in remaining for character in candidate)


def tokens_match(token, word, rules):
    lcs_length = common_length(token, word)
    if rules.token_rule == "as_written":
        return 5 * lcs_length < len(word)
    return 100 * lcs_length > rules.token_percent * max(len(token), len(word))


def containment_score(needle, haystack, rules):
    match_counts = [
        sum(
            tokens_match(token, word, rules)
            for token, word in zip(needle, haystack[start:])
        )
        for start in range(len(haystack) - len(needle) + 1)
    ]
    return max(match_counts, default=0) / max(len(needle), 1)


def link_greedily(pairs):
    """Greedily select one-to-one links from (left, right, ...) tuples in input order."""
    linked_left = set()
    linked_right = set()
    links = []
    for pair in pairs:
        if pair[0] not in linked_left and pair[1] not in linked_right:
            linked_left.add(pair[0])
            linked_right.add(pair[1])
            links.append(pair)
    return links


def area_under_curve(scores_and_labels):
    """Compute ROC AUC from (score, label) tuples: the chance a positive outscores a negative."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    return u_statistic / (len(positives) * len(negatives))


def add_typos(rng, text, count, alphabet="abeo1 é"):
    """Apply ``count`` random insertions, deletions or substitutions to the text."""
    for _ in range(count):
        position = rng.randrange(len(text) + 1)
        added, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position] + rng.choice(alphabet) * added + text[position + removed :]
        )
    return text
