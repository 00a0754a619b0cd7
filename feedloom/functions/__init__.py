"""Native column expressions: field cleansing and text helpers."""
