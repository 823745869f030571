"""``Column -> Column`` building blocks: person fields, masks, rules and page members."""
