SELECT seq,
       format('@{} Hi, I would like to buy your {} listed for {} in {} '
              || '(stash tab {}; position: left {}, top {})',
              ifnull(account_name, 'null'), ifnull(clean_name, 'null'), ifnull(note, 'null'),
              ifnull(league, 'null'), ifnull(stash_name, 'null'),
              ifnull(x::VARCHAR, 'null'), ifnull(y::VARCHAR, 'null')) AS private_message
FROM listings JOIN clean_item_names USING (seq)
