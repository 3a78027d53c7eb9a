"""Text templates for common licences: names, one-line notices and standard headers."""

LICENSE_TEMPLATES = {
    "AGPL-3.0": ("GNU Affero General Public License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "under the Apache 2.0 License",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL": ("GNU General Public License",),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL": ("GNU Lesser General Public License",),
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "Proprietary": ("All rights reserved",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
