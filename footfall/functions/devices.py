"""Device, platform, browser and tier flags from a user-agent string.

Each flag is a boolean expression over the lower-cased agent (and, optionally, an HTTP
Accept header), built from ``contains`` tests so it runs as generated JVM code.  Without an
Accept column the header is taken as empty, so the tests on it are false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 42 flags, in the order they appear in the output struct.
FLAG_NAMES = (
    "ipod", "iphone", "iphone_or_ipod", "android", "webkit", "android_webkit",
    "s60_oss_browser", "symbian_os", "windows_mobile", "blackberry", "blackberry_touch",
    "palm_webos", "palm_os", "smartphone", "brew", "danger_hiptop", "opera_mobile", "wap_wml",
    "mobile_quick", "playstation", "nintendo", "xbox", "game_console", "midp", "maemo_tablet",
    "archos", "sony_mylo", "mobile_long", "msie", "msie6", "msie7", "msie8", "msie9", "msie10",
    "firefox", "safari", "chrome", "opera", "windows", "tier_iphone", "tier_smartphones",
    "tier_other_phones",
)


def _any(ua: Column, *needles: str) -> Column:
    out = None
    for n in needles:
        c = ua.contains(n)
        out = c if out is None else (out | c)
    return out


def device_flags(agent: Column, accept: Column | None = None) -> dict[str, Column]:
    """All 42 flags as named boolean columns."""
    ua = F.lower(F.coalesce(agent, F.lit("")))
    acc = F.lower(F.coalesce(accept, F.lit(""))) if accept is not None else F.lit("")
    f: dict[str, Column] = {}
    f["ipod"] = ua.contains("ipod")
    f["iphone"] = ua.contains("iphone") & ~f["ipod"]
    f["iphone_or_ipod"] = _any(ua, "iphone", "ipod")
    f["android"] = ua.contains("android")
    f["webkit"] = ua.contains("webkit")
    f["android_webkit"] = f["android"] & f["webkit"]
    f["s60_oss_browser"] = f["webkit"] & _any(ua, "symbian", "series60")
    f["symbian_os"] = _any(ua, "symbian", "series60", "series70", "series80", "series90")
    f["wap_wml"] = acc.contains("vnd.wap") | acc.contains("wml")
    f["windows_mobile"] = _any(ua, "windows ce", "iemobile", "wm5 pie") | (f["wap_wml"] & ua.contains("windows"))
    f["blackberry"] = ua.contains("blackberry") | acc.contains("vnd.rim")
    f["blackberry_touch"] = ua.contains("blackberry95")
    f["palm_webos"] = ua.contains("webos")
    f["palm_os"] = _any(ua, "palm", "blazer", "xiino") & ~f["palm_webos"]
    f["smartphone"] = (f["iphone_or_ipod"] | f["s60_oss_browser"] | f["symbian_os"] | f["windows_mobile"]
                       | f["blackberry"] | f["palm_os"] | f["palm_webos"] | f["android"])
    f["brew"] = ua.contains("brew")
    f["danger_hiptop"] = _any(ua, "danger", "hiptop")
    f["opera_mobile"] = ua.contains("opera") & _any(ua, "mini", "mobi")
    f["midp"] = ua.contains("midp") | acc.contains("midp")
    f["mobile_quick"] = (f["wap_wml"] | f["brew"] | f["opera_mobile"] | f["smartphone"] | f["danger_hiptop"]
                         | f["midp"] | _any(ua, "up.browser", "openweb", "pda", "mobile", "up.link",
                                            "ericsson", "sec-sgh", "docomo", "kddi", "vodafone"))
    f["playstation"] = ua.contains("playstation")
    f["nintendo"] = _any(ua, "nintendo", "wii", "nitro")
    f["xbox"] = ua.contains("xbox")
    f["game_console"] = f["playstation"] | f["nintendo"] | f["xbox"]
    f["maemo_tablet"] = ua.contains("maemo") | (ua.contains("tablet") & ua.contains("linux"))
    f["archos"] = ua.contains("archos")
    f["sony_mylo"] = ua.contains("sony") & _any(ua, "qt embedded", "com2")
    f["mobile_long"] = f["mobile_quick"] | f["maemo_tablet"] | f["game_console"]
    f["msie"] = ua.contains("msie")
    f["msie6"] = _any(ua, "msie 6.0", "msie 6.1")
    f["msie7"] = ua.contains("msie 7.0")
    f["msie8"] = ua.contains("msie 8.0")
    f["msie9"] = ua.contains("msie 9.0")
    f["msie10"] = ua.contains("msie 10.0")
    f["firefox"] = ua.contains("firefox")
    f["safari"] = ua.contains("apple")
    f["chrome"] = ua.contains("chrome")
    f["opera"] = ua.contains("presto")
    f["windows"] = ua.contains("windows")
    f["tier_iphone"] = f["iphone_or_ipod"] | f["palm_webos"] | f["android"]
    f["tier_smartphones"] = f["smartphone"] & ~f["tier_iphone"]
    f["tier_other_phones"] = f["mobile_quick"] & ~f["tier_iphone"] & ~f["tier_smartphones"]
    return {name: f[name] for name in FLAG_NAMES}


def device_tier(agent: Column, accept: Column | None = None) -> Column:
    """``iphone``, ``smartphone``, ``other_phone`` or ``desktop`` for an agent."""
    f = device_flags(agent, accept)
    return (F.when(f["tier_iphone"], "iphone").when(f["tier_smartphones"], "smartphone")
            .when(f["tier_other_phones"], "other_phone").otherwise("desktop"))
