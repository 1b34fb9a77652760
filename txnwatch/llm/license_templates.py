"""License notice templates: the public names and standard excerpts of each license family."""

from __future__ import annotations


def _creative_commons_aliases(code: str, terms: str) -> tuple[str, ...]:
    return (
        f"CC {code}",
        f"Creative Commons {terms}",
        f"creativecommons.org/licenses/{code.lower()}",
    )


def _gnu_aliases(code: str, title: str) -> tuple[str, ...]:
    return (
        f"GNU {title}",
        f"GNU {code}",
        f"{code} license",
        f"{code}v3",
        f"{code}v2",
        f"SPDX-License-Identifier: {code}",
    )


# Names and aliases that notices use for each license family.
LICENSE_NAMES = {
    "AGPL": _gnu_aliases("AGPL", "Affero General Public License"),
    "Apache": (
        "Apache License",
        "apache.org/licenses",
        "SPDX-License-Identifier: Apache",
    ),
    "BSD": ("BSD license", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause"),
    "CC-BY": _creative_commons_aliases("BY", "Attribution"),
    "CC-BY-NC": _creative_commons_aliases("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND": _creative_commons_aliases("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _creative_commons_aliases("BY-SA", "Attribution-ShareAlike"),
    "GPL": _gnu_aliases("GPL", "General Public License"),
    "ISC": ("ISC License", "SPDX-License-Identifier: ISC"),
    "LGPL": _gnu_aliases("LGPL", "Lesser General Public License"),
    "MIT": (
        "MIT License",
        "opensource.org/licenses/MIT",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": ("Mozilla Public License", "MPL license", "SPDX-License-Identifier: MPL"),
    "public-domain": ("CC0", "Creative Commons Zero", "the Unlicense"),
}
# Non-commercial licenses with an additional condition also belong to the CC-BY-NC family.
LICENSE_NAMES["CC-BY-NC"] += (
    *_creative_commons_aliases("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_aliases("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Excerpts from license texts and standard headers that identify a family without naming it.
LICENSE_EXCERPTS = {
    "Apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ),
}

# Common notice sentences, with a placeholder for the license name.
NOTICE_FORMATS = (
    "{}",
    "Licensed under {} 4.0.",
    "Licensed under the {}, Version 2.0.",
    "Released under the {}.",
    "This work is licensed under a {} International License.",
    "Distributed under the terms of the {}, version 3 or later.",
    "Use of this source code is governed by the {}; see the file LICENSE.",
    "This program is free software: you can redistribute it under the {} as published.",
)

# Made-up license names that must be classified as unknown in every notice format.
UNKNOWN_LICENSE_NAMES = (
    "Acme License",
    "Example Public License",
    "general terms",
    "same license",
)

# Ordinary sentences that share vocabulary with license notices.
HARD_NEGATIVES = (
    "Researchers at MIT released a new study.",
    "Er kommt mit dem Zug.",
    "The Apache web server was restarted.",
    "The general public has no access to the commons.",
    "A gnu is a lesser known antelope.",
    "She renewed her driving license.",
    "You may see a license on it.",
    "All seats are reserved, and human rights were discussed.",
    "A creative team worked on the attribution of the painting.",
    "Please cc me on the reply.",
    "They moved from Raleigh, NC to Fargo, ND.",
    "Mozilla published a new version of its browser.",
    "The BSD socket interface is part of the source code.",
    "The domain name of a public library ends in org.",
)

# Words that only help identify a license as part of a bigram.
STOP_WORDS = tuple(
    "a all an and any are as be by can for in into is it los may must no of on or see the this "
    "to with without you".split()
)
