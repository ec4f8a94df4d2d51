"""DataFrame-to-DataFrame transformations, independent of input directories and stores.

``keyed``, ``ordered``, ``forest`` and ``numbering`` are skew-resistant primitives that spread hot
keys across many tasks. The other modules use them to implement the service's business rules.
"""
