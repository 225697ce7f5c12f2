"""Text corpus preparation for language model training.

No other part of the library imports this package, and it is the only one that runs Python on the
executors. Unless documented otherwise, every operator follows these conventions:

- Documents are rows with an integer `doc_id` and a `text` column. Null text is treated as empty.
- Text is processed in full and never truncated.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces empty output.
"""
