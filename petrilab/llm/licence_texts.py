"""Reference texts used to train the licence classifier and confirm its predictions."""

# Standard short notices and characteristic sentences from the licence text, keyed by family.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the terms of the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 License.",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the terms of the GNU General Public License.",
        "Licensed under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the terms of the GNU Lesser General Public License.",
        "Licensed under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the terms of the GNU Affero General Public License.",
        "Licensed under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "CC0 1.0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Boilerplate that can accompany any notice without changing its licence family.
NOTICE_BOILERPLATE = (
    "Copyright (c) the authors. All rights reserved.",
    "See the LICENSE file for details.",
    "You may obtain a copy of the License from the authors.",
)

# Hard negatives: sentences that use licence vocabulary but are not licence notices.
NON_LICENCE_SENTENCES = (
    "The pilot's license was suspended under the new law.",
    "Researchers at MIT released the study on Monday.",
    "The Apache server was upgraded to version 2.0 last year.",
    "The museum is open to the general public free of charge.",
    "She is a licensed nurse who works under the head of surgery.",
    "All seats are reserved for the human rights conference.",
    "The film was released under another title.",
    "This program is written with GNU tools and runs on BSD.",
    "The source code is distributed in binary forms and as a library.",
    "Permission was granted to any person to copy the files.",
    "The House of Commons agreed to the terms and conditions in writing.",
    "This work is creative, but the attribution of the text is uncertain.",
    "Mozilla published version 3.0 of the software with its documentation.",
    "The domain is dedicated to international public health.",
    "Smoking is strictly prohibited in any part of this building.",
    "You can modify the following file for any purpose without a fee.",
    "The foundation is subject to the applicable clause of the contract.",
    "Which license should I use for a library of this kind?",
    "The engine has 400 cc and is sold by the dealer without warranties.",
    "Each record has a universal identifier, as required.",
)

# Words too common to be useful features on their own.
STOP_WORDS = frozenset(
    "a all an and any are as be by can for in into is it may no of on or that the this to under "
    "with without you".split()
)
