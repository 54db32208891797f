"""Edge-case rows added to the test tables.

All rows, including the corrupted texts and log lines, are synthetic test data.
"""

from datetime import datetime, timedelta
from math import inf, nan

# This local time falls in the Central European daylight saving time (DST) gap.
NOW = datetime(2024, 3, 31, 2, 30)
LATER = NOW + timedelta(days=25)

EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    " NA",
    "null",
    "?! a",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    "tab\tnew\nline\r\nreturn\r",
    '"',
    '""',
    '"say ""hi"" \\" back\\',
    "  outer spaces  ",
    "# no comment",
    "nul\0and\N{REPLACEMENT CHARACTER}gone\N{ZERO WIDTH SPACE}here",
    "ΟΔΟΣ İstanbul ÉTÉ e\N{COMBINING ACUTE ACCENT}te ab_1 Ｆｕｌｌ ½½",
    "line\N{LINE SEPARATOR}next\x85end",
    "😀😀 𠀀𠀁 €5+$3",
    "甲乙丙 丁戊己庚",
    "n" * 100 + " " + "n" * 101,
    "la " * 200,
]
_TEXT_PAIRS = list(zip(EDGE_CASE_TEXTS, [*EDGE_CASE_TEXTS[1:], None], strict=True))

_LINES = [
    "",
    "only",
    "\t",
    "\t\t",
    "\t\t\t",
    "a\tb\t1",
    "a\tb\t2",
    "a\tb\t 1",
    'NA\t"null"\t"1"',
    '""\t""""\tN/A',
    '"tab\tinside"\t"x ""y"" z"',
    'mid"quote\tback\\"',
    '"never closed\tb',
    '"closed"early\tb',
    'a\t"',
    'a\tb\t1\t"',
    '"' + 'long ""quoted"" ' * 3000 + '"\tb',
    "q1\tq2\tlabel",
]


def _make_delivery_rows(delivery_id, file_name, split, lines, delivered_at):
    return [
        (delivery_id, file_name, split, line_no, line, delivered_at)
        for line_no, line in enumerate(lines, 1)
    ]


def _make_log_rows(log_id, *lines):
    return [(log_id, 10 * i, line) for i, line in enumerate(lines, 1)]


def _format_log_line(time, message, level="INFO"):
    return f"2024-03-31 {time} - trainer - {level} - {message}"


_TRAIN, _TEST = 9_000_000_000, 9_100_000_000
_LOGITS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [nan, 1.0],
    [inf, inf],
    [-inf, 0.0],
]
_LOGITS += [
    [-3e38, 3e38],
    [3e38, -3e38],
    [0.0, 700.0],
    [0.0, -0.0],
    [0.0, 0.0],
    [0.5, 0.25],
]

EDGE_CASE_ROWS = {
    "train_pairs": [
        (_TRAIN + i, *pair, (0, 1, None, 1, 2)[i % 5], 1 + i % 3)
        for i, pair in enumerate(_TEXT_PAIRS * 2)
    ],
    "test_pairs": [
        (_TEST + i, *pair, "abc"[i % 3]) for i, pair in enumerate(_TEXT_PAIRS * 2)
    ],
    "pair_lines": [
        *_make_delivery_rows(900_001, "odd train.tsv", "train", _LINES, NOW) * 2,
        *_make_delivery_rows(900_002, "odd train.tsv", "train", _LINES[::-1], NOW),
        *_make_delivery_rows(900_003, "odd/test=1%.tsv", "test", _LINES, LATER),
        *_make_delivery_rows(900_004, "odd/test=1%.tsv", "test", _LINES[3:], NOW),
        *_make_delivery_rows(900_005, "emptied.tsv", "train", ["a\tb\t1"], NOW),
        *_make_delivery_rows(900_006, "emptied.tsv", "train", [""], LATER),
        *_make_delivery_rows(900_007, "other.tsv", "dev", ["a\tb\t1"], NOW),
    ],
    "member_scores": [
        *((_TEST, "bert", score, LATER) for score in (None, nan, inf, -0.1, 1.1)),
        *((_TEST, "bert", score, NOW) for score in (0.25, 0.75, 0.75)),
        *(
            (_TEST + 1, model, 0.0, NOW)
            for model in ("tfidf_lr", "lstm", "bert", "other")
        ),
        *((_TRAIN + 1, model, 1.0, LATER) for model in ("tfidf_lr", "lstm", "bert")),
        (_TEST + 2, "lstm", nan, NOW),
        (-1, "lstm", 0.5, NOW),
        (-2, "other", 0.5, NOW),
    ],
    "fold_logits": [
        *(
            (1, fold, epoch, "valid", i // 4, _TRAIN + i, logits, NOW)
            for fold, epoch in ((1, 1), (1, 2), (1, 2))
            for i, logits in enumerate(_LOGITS)
        ),
        # One fold with a single class, and one whose only epoch has an AUC of 0.
        (1, 2, 1, "valid", 0, _TRAIN, [0.0, 1.0], LATER),
        (1, 3, 1, "valid", 0, _TRAIN, [0.0, 1.0], NOW),
        (1, 3, 1, "valid", 0, _TRAIN + 1, [1.0, 0.0], NOW),
        (2, 1, 1, "valid", 0, _TRAIN, None, NOW),
        *(
            (
                1,
                fold,
                epoch,
                "test",
                0,
                _TEST + i,
                logits if epoch == 2 else [0.0, 1.0],
                NOW,
            )
            for fold in range(1, 6)
            for epoch in (1, 2)
            for i, logits in enumerate(_LOGITS)
        ),
        (1, 6, 1, "test", 0, _TEST, [0.0, 1.0], LATER),
    ],
    "run_log": _make_log_rows(
        900_001,
        _format_log_line("01:00:00,000", "Fold 1 AUC: 0.9"),
        _format_log_line("01:00:00,000", "Start first"),
        _format_log_line("01:59:59,999", "Stage load"),
        _format_log_line("02:30:00,001", "Fold 4"),
        _format_log_line("03:00:00,000", "Fold 5", "WARNING"),
        _format_log_line("03:00:01,000", "Epoch 1, Loss: nan, Val AUC: 0.5"),
        _format_log_line("03:00:02,000", "Fold 4 AUC: nan"),
        _format_log_line("03:00:02,000", "Fold 04 AUC: 0.5"),
        _format_log_line("25:00:00,000", "Start impossible"),
        _format_log_line("03:00:03,000", "Start two words"),
        _format_log_line("03:00:04,000", "Train size: 1234567890"),
        _format_log_line("03:00:05,000", "Test size: 12\n"),
        _format_log_line("03:00:06,000", "", "ERROR"),
        _format_log_line("04:00:00,000", "Start second"),
        _format_log_line("04:00:01,000", "Epoch 2, Loss: 0.25, Val AUC: 0.75"),
        _format_log_line("04:00:02,000", "Stage fold"),
        _format_log_line("03:00:00,000", "Mean AUC: 0.5 ± nan"),
        _format_log_line("03:00:01,000", "Saved here"),
        "2024-02-30 03:00:02,000 - trainer - INFO - Start never",
        "",
    )
    * 2,
    "score_lines": [
        ("../only a backup", "bert_result.csv.bak", 1, "0.5"),
        *[("cut off", "lstm_result.csv", 7, "0.5")] * 2,
    ],
    "segment_words": [
        # These frequencies make two segmentations of the same character sequence equally likely.
        ("甲乙", 6),
        ("乙丙", 2),
        ("乙丙", 4),
        ("丁戊己庚", -5),
        ("丁戊", None),
        (None, 7),
        ("", 7),
    ],
    "word_vectors": [
        *((f"copy {i}", [1.0] * 100) for i in range(13)),
        ("n" * 100, [0.0] * 100),
    ],
    "embeddings": [
        (900_001, None, 1),
        (900_002, [0.5] * 63, 1),
        (900_003, [0.5] * 63 + [nan], 1),
        (900_004, [0.5] * 63 + [None], 1),
        (900_005, [0.5] * 64, None),
        (900_006, [0.25] * 64, -3),
    ],
}
