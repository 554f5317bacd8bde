"""Code tables of the login platform, stated as data.

Both tables are matched exactly and case-sensitively; values outside them
fall to the defaults documented on each lookup.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# OPEN_TYPE code of the open-login provider -> provider name.
OAUTH_TYPES = {
    1: "QQ",
    2: "SECC",
    3: "LNSC",
    4: "CFFEX",
    5: "WECHAT",
    6: "WECHAT_GZH",
    7: "GXU",
    8: "WEIBO",
}

# App type -> the client codes that report it. A code containing "IOS" is an
# iOS build, every other listed code an Android build.
APP_TYPE_CLIENTS = {
    "ZD_QUICK": ["IOS_STUDENT_QUICK", "ZD_IOS_QUICK"],
    "ZD_STORE": ["IOS_STUDENT_STORE", "ZD_IOS_STORE", "ANDROID_STUDENT_STORE", "ZD_ANDROID_STORE"],
    "JSQ_QUICK": ["IOS_TEACHER_QUICK", "JSQ_IOS_QUICK"],
    "JSQ_STORE": ["IOS_TEACHER_STORE", "JSQ_IOS_STORE", "ANDROID_TEACHER_STORE", "JSQ_ANDROID_STORE"],
    "SX_QUICK": ["IOS_VIP_QUICK", "SX_IOS_QUICK"],
    "SX_STORE": ["SX_IOS_STORE", "ANDROID_VIP_STORE", "SX_ANDROID_STORE"],
    "ZHSW_STORE": ["ZHSW_IOS_STORE", "ZHSW_ANDROID_STORE"],
    "XHZ_QUICK": ["ERP_IOS_QUICK", "ERP_ANDROID_QUICK"],
}

# App type and platform of any other non-null client code (web logins).
DEFAULT_APP = ("WEB", "PC")

# Product lines of the daily active users report: app type prefix -> product.
PRODUCT_PREFIXES = {"ZD_": "ZD", "JSQ_": "JSQ", "SX_": "SX"}
DEFAULT_PRODUCT = "WEB"
ALL_PRODUCTS = "ALL"

# Province given to schools missing from the lookup ("other").
UNKNOWN_PROVINCE = "其它"


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def oauth_type(open_type: Column) -> Column:
    """Provider name of an OPEN_TYPE code; null for any other value."""
    return F.try_element_at(_literal_map(OAUTH_TYPES.items()), open_type)


def _client_pairs():
    for app, codes in APP_TYPE_CLIENTS.items():
        for code in codes:
            yield code, app


def app_type(client_code: Column) -> Column:
    """App type of a client code: the table's value, WEB for other codes, null for null."""
    mapped = F.try_element_at(_literal_map(_client_pairs()), client_code)
    return F.when(client_code.isNotNull(), F.coalesce(mapped, F.lit(DEFAULT_APP[0])))


def app_platform(client_code: Column) -> Column:
    """IOS or ANDROID for a listed client code, PC for other codes, null for null."""
    known = F.try_element_at(_literal_map(_client_pairs()), client_code).isNotNull()
    return (
        F.when(client_code.isNull(), F.lit(None).cast("string"))
        .when(known & client_code.contains("IOS"), F.lit("IOS"))
        .when(known, F.lit("ANDROID"))
        .otherwise(F.lit(DEFAULT_APP[1]))
    )


# Product lines in a fixed order, so a product can travel as a small int through aggregations.
PRODUCT_ORDER = ["ZD", "JSQ", "SX", "WEB"]


def product_code(app_type_col: Column) -> Column:
    """Position of the product line in ``PRODUCT_ORDER`` (0-based)."""
    name = product(app_type_col)
    return F.array_position(F.array(*[F.lit(p) for p in PRODUCT_ORDER]), name).cast("int") - 1


def product_name(code: Column) -> Column:
    """Product line of a ``product_code``."""
    return F.element_at(F.array(*[F.lit(p) for p in PRODUCT_ORDER]), code + 1)


def product(app_type_col: Column) -> Column:
    """Product line of an app type by prefix; WEB for anything else or null."""
    expr = F.lit(DEFAULT_PRODUCT)
    for prefix, name in reversed(list(PRODUCT_PREFIXES.items())):
        expr = F.when(app_type_col.startswith(prefix), F.lit(name)).otherwise(expr)
    return F.coalesce(expr, F.lit(DEFAULT_PRODUCT))
