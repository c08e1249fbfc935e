"""Text preprocessing for LLM training: archives, filtering, deduplication and token files.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to a directory of
Parquet tables. Nothing else in the library depends on this subpackage.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and long text is never truncated.
- Invalid UTF-8 bytes are decoded as replacement characters.
- Rows with null or duplicate ids are processed normally and keep their ids.
- Empty input produces empty output.
- Operators only read the columns they reference. Filters pass other columns through unchanged.
"""
