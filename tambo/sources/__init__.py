"""Export tables read with declared types, and workbook-level source checks."""
