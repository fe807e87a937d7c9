-- Pieces of a name that mark a trust, fund or company. Spaces count.
SELECT unnest([
    ' ag', ' associates', ' b.v.', ' bank', ' bv', ' capital', ' co ', ' co.', ' company', ' corp',
    'corp.', ' corporation', ' foundation', ' fund', ' funds', ' gmbh', ' group', ' holding',
    ' holdings', ' inc', 'inc.', ' incorporated', ' insurance', 'l.l.c', ' l.l.p', 'l.p', ' l.p.',
    ' limited', ' llc', ' llc.', ' llp', ' lp', ' ltd', 'ltd.', ' management', ' manager', ' n.v.',
    ' nv', ' partners', ' partnership', ' plc', ' pte', ' s.a ', ' s.a.', ' trust', ' ventures'
]) AS fragment
