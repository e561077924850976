"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import random

from riskloom import recipe, schema

HOT_USER = "u00"
LABELLED_USERS = [f"u{number:02d}" for number in range(56)] + [
    "U00",
    " spaced ",
    'quote",comma',
    "用户",
]
UNLABELLED_USERS = [f"t{number:02d}" for number in range(14)]

NOMINALS = [
    "category 0",
    "category 1",
    "category 10",
    "category 2",
    "CATEGORY 1",
    r"\N",
    None,
    "",
    "a_",
    "_b",
]
ORDINALS = ["level 0", "level 21", "category 49", "7", "-3", "007", None, r"\N"]
INVALID_ORDINALS = [
    "level 50",
    "level 07",
    "Level 3",
    "level 3 ",
    "level 3\n",
    "1234567890",
    "٣",
    "unknown",
    "",
]
FREE_TEXTS = ["web", "Web", "-1", None, "é", "z", "￿", "😀", "x" * 900]
NUMBERS = [0, 0, 1, 2, 3, 35, None, 2**53, 2**53 + 1]
AVERAGES = [0.0, -0.0, 1.5, 2.25, None, float("nan"), float("inf")]

CODES = [
    f"{entity}_{action}"
    for entity in ("card", "bill", "loan")
    for action in ("open", "view", "edit", "bind")
]
EDGE_CASE_CODES = [
    "Card-Bind.v2/x",
    "-1",
    "",
    None,
    "NaN",
    "RÉESSAI",
    "扫码 支付",
    "a,bb,bb",
    " card_open ",
    "x²½",
]
CATEGORIES = ["ab", "AB", "-999", None, "", "a.b `c` ${d} 'e\\", recipe.WATCHED_TYPE]
AMOUNTS = [None, 0, -40, 5, 5, 7, 120, 999, 6_000_000_000]
REMARKS = [
    None,
    None,
    "",
    "NA",
    " a,b ",
    'say "hi"',
    '"',
    "back\\slash\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#🎉\0",
    "\t",
]
ADDRESSES = [None, "", "i1", "I1", "i2", "i3", "i4"]
EDGE_CASE_TIMES = [
    "0 days 00:00:00",
    "15 days 23:59:59.999999999",
    "0016 jours 06:59:59",
    "9999 d 12:00:00.5",
    "unknown",
    "",
    "3 days",
    "3 days 24:00:00",
    "3 days 10:00:00\n",
    "3 days 10:00:00.",
    "-1 days 10:00:00",
    "12345 days 10:00:00",
]

VALID_TIME = "3 days 10:00:00"
CSV_LINES = [
    f"u01,10,p,i,o,k,s,ip,net,plain,{VALID_TIME}",
    f"u01,10,p,i,o,k,s,ip,net,plain,{VALID_TIME}",
    f'"newcomer","-007","NA",,"","null",N/A,nan,NaN,"a ""b"", c\\","{VALID_TIME}"',
    f'u02,,Na, ,\\N,k,s,ip,net,"{"long, " * 5000}",{VALID_TIME}',
    'u02,999999999999999999,p,i,o,k,s,ip,net,"' + '""' * 5000 + '",0 days 00:00:01',
    "",
    f"u03,10,p,i,o,k,s,ip,net,{VALID_TIME}",
    f"u03,10,p,i,o,k,s,ip,net,note,{VALID_TIME},",
    f'u03,10,p,i,o,k,s,ip,net,mid"quote,{VALID_TIME}',
    f'u03,10,p,i,o,k,s,ip,net,"closed"early,{VALID_TIME}',
    'u03,10,p,i,o,k,s,ip,net,"cut off, in the',
    "NULL,abc,p,i,o,k,s,ip,net,note,never",
    "u03,1.5,p,i,o,k,s,ip,net,note,never",
    f"u03,+5,p,i,o,k,s,ip,net,note,{VALID_TIME}",
    f"u03, 5,p,i,o,k,s,ip,net,note,{VALID_TIME}",
    f"u03,1000000000000000000,p,i,o,k,s,ip,net,note,{VALID_TIME}",
    "u03,10,p,i,o,k,s,ip,net,note,",
    f"u03,10,p,i,o,k,s,ip,net,note,{VALID_TIME} ",
]


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all input tables."""
    rng = random.Random(7)
    train_users = (
        [HOT_USER] * 25
        + LABELLED_USERS[1:45]
        + LABELLED_USERS[56:]
        + ["only in logs", "t01"]
    )
    test_users = ["t00"] * 6 + UNLABELLED_USERS[1:10] + ["u05"]
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(["user"] + CSV_LINES, 1)
    ]
    return {
        "train_label": [
            {"user_id": user, "label": int(i % 3 == 0)}
            for i, user in enumerate(LABELLED_USERS)
        ],
        "train_base": [{"user_id": "u02"}]
        + [_generate_profile(rng, user) for user in ["no label", *LABELLED_USERS[3:]]],
        "test_base": [
            _generate_profile(rng, user) for user in ["u05", *UNLABELLED_USERS[:-1]]
        ]
        + [
            {
                "user_id": UNLABELLED_USERS[-1],
                "balance_avg": "level 21",
                "service3": "category 1",
                "city": "new",
            }
        ],
        "train_op": _add_duplicates(
            [_generate_operation(rng, rng.choice(train_users)) for _ in range(500)]
        ),
        "test_op": _add_duplicates(
            [_generate_operation(rng, rng.choice(test_users)) for _ in range(90)]
        )
        + [
            {"user_id": "t10", "op_type": "-1", "op_mode": "", "tm_diff": "unknown"},
            {
                "user_id": "t11",
                "op_type": None,
                "op_mode": "brand_new",
                "tm_diff": VALID_TIME,
            },
        ],
        "train_trans": _add_duplicates(
            [_generate_transaction(rng, rng.choice(train_users)) for _ in range(350)]
        )
        + [
            {"user_id": "u50", "amount": 5, "type2": category, "tm_diff": VALID_TIME}
            for category in (None, "-999", "")
        ],
        "test_trans": _add_duplicates(
            [_generate_transaction(rng, rng.choice(test_users)) for _ in range(70)]
        )
        + [
            {
                "user_id": "t10",
                "amount": None,
                "type1": "brand new",
                "tm_diff": "20 days 20:00:00",
            }
        ]
        * 20
        + [{"user_id": "t12", "amount": -3, "tm_diff": "unknown"}],
        "trans_lines": lines
        + lines[:4]
        + [{"file_name": "only header.csv", "line_no": 1, "line": "user"}],
    }


def _add_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[:15] + rows[:1] * 40


def _generate_profile(rng: random.Random, user: str) -> dict:
    ordinals = ORDINALS[:6] if rng.random() < 0.3 else ORDINALS * 3 + INVALID_ORDINALS
    return {
        "user_id": user,
        **{column: rng.choice(NOMINALS) for column in schema.NOMINAL_COLUMNS},
        **{column: rng.choice(ordinals) for column in schema.ORDINAL_COLUMNS},
        **{column: rng.choice(NUMBERS) for column in schema.NUMERIC_COLUMNS},
        "login_cnt_avg": rng.choice(AVERAGES),
        **{
            column: rng.choice(FREE_TEXTS)
            for column in ("service3_level", "signup_channel", "device_model")
        },
    }


def _generate_time(rng: random.Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_TIMES)
    return f"{rng.randrange(31)} days {rng.randrange(24):02d}:{rng.choice(('00', '59'))}:07.250"


def _generate_operation(rng: random.Random, user: str) -> dict:
    return {
        "user_id": user,
        **{
            column: rng.choice(CODES * 2 + EDGE_CASE_CODES)
            for column in schema.OPERATION_COLUMNS
        },
        **{column: rng.choice(ADDRESSES) for column in schema.ADDRESS_COLUMNS},
        "tm_diff": _generate_time(rng),
    }


def _generate_transaction(rng: random.Random, user: str) -> dict:
    return {
        "user_id": user,
        "amount": rng.choice([*AMOUNTS, rng.randrange(1000), rng.randrange(1000)]),
        **{column: rng.choice(CATEGORIES[1:4]) for column in schema.CATEGORY_COLUMNS},
        "type1": rng.choice(CATEGORIES),
        **{column: rng.choice(ADDRESSES) for column in schema.ADDRESS_COLUMNS},
        "remark": rng.choice(REMARKS),
        "tm_diff": _generate_time(rng),
    }
