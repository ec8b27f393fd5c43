"""SHA-256 digests of the canonical form of long licences, stored instead of their full text."""

# (SPDX identifier, digest) pairs. Licences with a "how to apply" appendix are listed with and without it, and older
# GNU licences also with their publisher's former address. Any change to the canonical form invalidates these digests.
FULL_TEXT_DIGESTS = [
    ("Apache-2.0", "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2"),
    ("Apache-2.0", "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    (
        "BSD-3-Clause",
        "d0a339eb5454123c6a1f2696aace557e0561866f3fe33b93ffad58ecfcab7060",
    ),
    ("CC0-1.0", "adf75bc38a3fbbdcbadda90b262623acbb176db40d4de0538e4bddaa4c7f8d2a"),
    (
        "GFDL-1.2-only",
        "f48e356f25fcd212122463ee8f7893f9f8067df767a6755dba15c164d5912553",
    ),
    (
        "GFDL-1.2-only",
        "8fd700b0f42647c75a2cfbb2472d112510182a9f703ce9c244f77959612ce23c",
    ),
    (
        "GFDL-1.3-only",
        "4aefe948d1ef107aed90e132ef2b4aa1bbb8623bc3e8a8248fa9c68a598c4736",
    ),
    (
        "GPL-1.0-only",
        "ac910954c3184907f3947de0193b0169b8c69656ff2de7f3330438f6ba4fb746",
    ),
    (
        "GPL-1.0-only",
        "37db03271fdeed88fe83be8ac51332e15411b9cb9e2d4a4115e8e17607a393e9",
    ),
    (
        "GPL-1.0-only",
        "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    ),
    (
        "GPL-1.0-only",
        "f232925431d2d55747a36370e31e138c0824a35bde5dbfeeec66845c3b722972",
    ),
    (
        "GPL-2.0-only",
        "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee",
    ),
    (
        "GPL-2.0-only",
        "3c9c7bb00c605b0ee1ac6115a2c34f0dfbcc6e738a5f89014f007243b8550fe8",
    ),
    (
        "GPL-2.0-only",
        "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    ),
    (
        "GPL-2.0-only",
        "4c9f93510000cb23d26fa4a5fc7f56e58582459e760ede3d744c1ac784fd85a0",
    ),
    (
        "GPL-3.0-only",
        "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64",
    ),
    (
        "GPL-3.0-only",
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    ),
    (
        "LGPL-2.0-only",
        "4a1b1cb15d45262f049457ae26945909d0e5af93e2e3fb5de82c9f72ac6bebe2",
    ),
    (
        "LGPL-2.0-only",
        "ec319580a90186ce9cf6d6ee27bb0705c53d19cb064b159076523875665ac5f5",
    ),
    (
        "LGPL-2.0-only",
        "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e",
    ),
    (
        "LGPL-2.0-only",
        "8ac312a5d7e49e0097d2d79d9521ebd2797f2e7ac055eef105feb7d8fe827289",
    ),
    (
        "LGPL-2.1-only",
        "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98",
    ),
    (
        "LGPL-2.1-only",
        "be65590d2817022a3fd85b44ec6fd80666c06547d6e2a17d88094040c11330e6",
    ),
    (
        "LGPL-2.1-only",
        "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    ),
    (
        "LGPL-2.1-only",
        "019d8924eb4af4372c92f25cfbac86b20f9dfe19473b839f5ee54e9f2af76d71",
    ),
    (
        "LGPL-3.0-only",
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    ),
    ("MPL-1.1", "359d8e23fce3481f0ebc05ffac20e2ef99dc2d2f7983a4931cf9ac7ade8fa10a"),
    ("MPL-2.0", "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b"),
]
