"""Notice templates for common licenses, with the restriction category of each license."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public domain",
    "permissive",
    "copyleft",
    "no derivatives",
    "noncommercial",
    "proprietary",
)


class Template(NamedTuple):
    """One variant of a license notice. ``category`` is one of ``CATEGORIES``."""

    license: str
    category: str
    text: str


_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:"
)
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.",
)
_BSD_ENDORSEMENT_SUFFIX = (
    "be used to endorse or promote products derived from this software without specific prior "
    "written permission."
)


def _build_bsd_notices(*extra_clauses: str) -> list[str]:
    """Build BSD notice variants with and without clause numbers, omitting the common disclaimer.

    Variants starting with "All rights reserved." are included because the phrase is part of the
    notice in that position and does not indicate a proprietary license.
    """
    clauses = (*_BSD_CLAUSES, *extra_clauses)
    numbered_clauses = [
        f"{number}. {clause}" for number, clause in enumerate(clauses, start=1)
    ]
    return [
        " ".join([preamble, *clause_list])
        for preamble in (_BSD_GRANT, f"All rights reserved. {_BSD_GRANT}")
        for clause_list in (numbered_clauses, clauses)
    ]


# Maps (SPDX identifier, category) to phrases from the license's public notices.
_NOTICES = {
    ("CC0-1.0", "public domain"): [
        "CC0 1.0 Universal",
        "CC0 Public Domain Dedication",
        "creativecommons.org/publicdomain/zero/1.0",
        "has waived all copyright and related or neighboring rights to",
        "dedicated all copyright and related and neighboring rights to this software to the public "
        "domain worldwide.",
    ],
    ("Unlicense", "public domain"): [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ],
    ("Apache-2.0", "permissive"): [
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, "
        "royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such "
        "Derivative Works in Source or Object form.",
    ],
    ("BSD-2-Clause", "permissive"): ["BSD 2-Clause License", *_build_bsd_notices()],
    ("BSD-3-Clause", "permissive"): [
        "BSD 3-Clause License",
        f"nor the names of its contributors may {_BSD_ENDORSEMENT_SUFFIX}",
        *_build_bsd_notices(
            "Neither the name of the copyright holder nor the names of its contributors may "
            + _BSD_ENDORSEMENT_SUFFIX
        ),
        *_build_bsd_notices(
            f"The name of the author may not {_BSD_ENDORSEMENT_SUFFIX}"
        ),
    ],
    ("ISC", "permissive"): [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    ("MIT", "permissive"): [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    ("MPL-2.0", "copyleft"): [
        "under the Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}

# The GNU licenses: identifier, name and version.
_GNU = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_NOTICES |= {
    (identifier, "copyleft"): [
        f"GNU {name} Public License, version {version}",
        f"GNU {name} Public License v{version}",
        f"under the terms of the GNU {name} Public License as published by the Free Software "
        f"Foundation, either version {version} of the License",
    ]
    for identifier, name, version in _GNU
}

# The Creative Commons licenses: short name, full name and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"),
)
_NOTICES |= {
    (f"CC-{short_name}-{version}", category): [
        f"CC {short_name} {version}",
        *(
            f"Creative Commons {name} {version}"
            for name in dict.fromkeys(
                [full_name, full_name.replace("NoDerivatives", "NoDerivs")]
            )
        ),
        f"creativecommons.org/licenses/{short_name}/{version}",
    ]
    for short_name, full_name, category in _CREATIVE_COMMONS
    for version in ("1.0", "2.0", "2.1", "2.5", "3.0", "4.0")
}
# Version 1.0 lists the NC and ND terms in reverse order.
_NOTICES["CC-BY-NC-ND-1.0", "noncommercial"] += [
    "CC BY-ND-NC 1.0",
    "Creative Commons Attribution-NoDerivs-NonCommercial 1.0",
    "creativecommons.org/licenses/by-nd-nc/1.0",
]

TEMPLATES = (
    *(
        Template(identifier, category, text)
        for (identifier, category), texts in _NOTICES.items()
        for text in (*texts, f"SPDX-License-Identifier: {identifier}")
    ),
    Template("All-Rights-Reserved", "proprietary", "All rights reserved."),
)
