"""License names and text templates used by the license scanner."""

# Maps each license family's label to the phrase that identifies it.
LICENSE_NAMES = {
    "apache": "apache license",
    "cc-by": "cc by",
    "gpl": "gnu general public license",
    "mit": "mit license",
}

_UNDER = "under <<beginOptional>>the terms of<<endOptional>>"
_GRANT = f"""<<var;name="verb";match="licensed|licenced|released|distributed|published|available">> {_UNDER}
<<var;name="article";match="the|a|">>"""
_VERSION = """<<beginOptional>>as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>>
<<endOptional>> <<var;name="version";match="version {0}|v{0}">>"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: <<var;name="bullet";match=".{0,3}">> Redistributions of source code must
retain the <<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following
disclaimer. <<var;name="bullet";match=".{0,3}">> Redistributions in binary form must reproduce the
<<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED <<beginOptional>>BY <<var;name="holder";match=".{1,120}">><<endOptional>>
"AS IS" AND ANY <<var;name="express";match="EXPRESS|EXPRESSED">> OR IMPLIED WARRANTIES"""
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}
_GNU_LICENSES = {
    "agpl-3.0": ("Affero General", "3"),
    "gpl-2.0": ("General", "2"),
    "gpl-3.0": ("General", "3"),
    "lgpl-2.1": ("Lesser General", r"2\.1"),
    "lgpl-3.0": ("Lesser General", "3"),
}

# The published notices and grants of common licenses, in template markup. A label may have multiple templates.
TEMPLATES = (
    (
        "all-rights-reserved",
        '<<beginOptional>>Copyright <<var;name="holder";match=".{1,24}">><<endOptional>> All rights reserved.',
    ),
    (
        "apache-2.0",
        f"""{_GRANT} Apache <<beginOptional>>License,<<endOptional>> <<beginOptional>>Version<<endOptional>> 2.0
        <<beginOptional>>(the "License"); you may not use this file except in compliance with the
        License.<<endOptional>>""",
    ),
    ("bsd-2-clause", f"{_BSD} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"""{_BSD} <<var;name="bullet";match=".{{0,3}}">> Neither the <<var;name="name";match="name|names">> of
        <<var;name="holder";match=".{{1,120}}">> may be used to endorse or promote products derived from this software
        without specific prior written permission. {_BSD_DISCLAIMER}""",
    ),
    (
        "cc0-1.0",
        f"{_GRANT} <<beginOptional>>Creative Commons<<endOptional>> CC0 <<beginOptional>>1.0<<endOptional>>",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("mit-notice", f'{_GRANT} MIT <<var;name="license";match="License|Licence">>'),
    (
        "mit-text",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";match=".{1,60}">> (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice <<beginOptional>>(including the
        next paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License,
        <<var;name="version";match="v|version">> 2.0.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (
            f"cc-{code}-4.0",
            f'{_GRANT} <<var;name="terms";match="CC {code}|Creative Commons {terms}">> 4.0',
        )
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
    *(
        (label, f"{_UNDER} the GNU {kind} Public License {_VERSION.format(version)}")
        for label, (kind, version) in _GNU_LICENSES.items()
    ),
)
