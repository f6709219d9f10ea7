"""Generic DataFrame operators, parameterized by column and independent of the taxi schema."""
